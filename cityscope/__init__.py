"""cityscope: Spark jobs that fuse weather readings, census counts, OpenStreetMap
features, flood risk and service metrics into urban vulnerability indices and
operational reports.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers (``sources``), writers (``sinks``),
batch jobs that compose them (``plans``) and Structured Streaming jobs
(``streaming``). Callers own the session and the paths.
"""

__version__ = "0.1.0"
