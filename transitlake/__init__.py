"""transitlake: Spark jobs for GTFS-Realtime feeds and GTFS static schedules.

Sources (``transitlake.sources``) read landed payloads and schedule archives,
decode protobuf feeds and fetch from providers.  Operators
(``transitlake.operators``) flatten feeds, keep current-alert state, look up
history, profile times and cut schedules to agencies.  Sinks
(``transitlake.sinks``) write the partitioned history and the versioned
current-alerts and schedule stores.  ``transitlake.plans`` has ready-made jobs
over a folder of tables, and ``transitlake.streaming`` the Structured Streaming
versions of ingestion.  Start a session with ``transitlake.session.build_session``
or apply the library's settings to an existing one with ``configure``.
"""
