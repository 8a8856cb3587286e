FROM groups_raw
