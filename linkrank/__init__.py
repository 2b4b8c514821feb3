"""linkrank: damped link ranking over large directed link graphs on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``linkrank.operators``  graph building, the damped rank update, the iteration loop,
  rankings, host roll-ups, graph profiles and saved-state handling;
* ``linkrank.sources``    readers and writers: sectioned graph text files, the
  ``id<TAB>rank<TAB>o1,o2`` rank-state text format and the ``rank<TAB>url`` ranking text;
* ``linkrank.functions``  column expressions (URL host, integer fields, rank text);
* ``linkrank.plans``      whole jobs over the crawl tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``linkrank.streaming``  Structured Streaming ingestion of the link feed.
"""

from linkrank.session import checkpoint_root, scratch_dir

__all__ = ["checkpoint_root", "scratch_dir"]
