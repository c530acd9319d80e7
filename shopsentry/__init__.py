"""shopsentry: Spark jobs that find abusive behaviour in a shop's event log.

Layers: ``sources`` (read and write tables and streams), ``functions``
(column expressions), ``operators`` (DataFrame-to-DataFrame rules and
figures), ``streaming`` (Structured Streaming queries), ``plans`` (multi-step
runs) and ``jobs`` (scheduled entry points over a folder of tables).
"""
