"""shardpack: pack many small binary files into a few key-sorted Hadoop SequenceFiles with Spark.

The library reads manifests of file URIs, deals the files round-robin over N shards, fetches
their bytes on the executors, and writes each shard as one SequenceFile in a timestamped run
directory whose location is published through a pointer file.  Every stage is also usable on
its own as a DataFrame operator, and a set of reports audits manifests, the file store, pack
requests and the run directories left under output roots.
"""

__version__ = "0.1.0"
