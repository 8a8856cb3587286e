"""Default labels for missing values. Dashboards filter on these exact strings."""

DEFAULT_ORGANIZER_NAME = "Sin asignar"
DEFAULT_MEMBER_NAME = "Anonymous Member"
UNKNOWN_STATUS = "unknown"
DEFAULT_PARTICIPANT_NAME = "Anonymous"
DEFAULT_VENUE_NAME = "Establecimiento Privado/Virtual"
