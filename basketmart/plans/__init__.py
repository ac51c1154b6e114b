"""Job plans: the mart build, the KPI and QA packs, incremental refresh, and
one entry function per published query."""
