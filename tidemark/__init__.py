"""tidemark: keyed sensor-stream analytics on Spark DataFrames.

Subpackages: ``sources`` (readers), ``functions`` (column expressions and
registered functions), ``operators`` (DataFrame -> DataFrame operators),
``sinks`` (writers), ``streaming`` (restartable stream jobs) and ``plans``
(one job per query over a folder of tables).
"""
