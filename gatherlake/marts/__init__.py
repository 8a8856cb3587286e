"""The six data marts: their schemas, staging logic and merge rules."""

from gatherlake.marts.base import Mart
from gatherlake.marts.events import EventMart
from gatherlake.marts.groups import GroupDimension
from gatherlake.marts.members import MemberDimension, MembershipFact
from gatherlake.marts.topics import TopicBridge
from gatherlake.marts.venues import VenueSummary

GROUPS = GroupDimension()
MEMBERS = MemberDimension()
EVENTS = EventMart()
MEMBERSHIPS = MembershipFact()
BRIDGE = TopicBridge()
VENUES = VenueSummary()

ALL_MARTS: tuple[Mart, ...] = (GROUPS, MEMBERS, EVENTS, MEMBERSHIPS, BRIDGE, VENUES)
