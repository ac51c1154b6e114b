"""DataFrame -> DataFrame operators of the mart, KPIs, checks and feeds."""
