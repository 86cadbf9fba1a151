"""DataFrame -> DataFrame operators over one campaign's audience, one row per member."""
