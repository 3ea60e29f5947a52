"""The packer's operators under one roof, each usable on its own DataFrame.

| Operator | Function |
| --- | --- |
| read and number manifest files (one or more, in order) | :func:`read_manifests` |
| group consecutive URIs into batches of approx_files div N + 1 | :func:`batch_uris` |
| turn batches back into one row per URI | :func:`explode_batches` |
| fetch each URI's bytes from a file system, in order | :func:`fetch_blobs` |
| fetch each URI's bytes from a blob table | :func:`fetch_blobs_from_table` |
| deal records round-robin over N shards | :func:`assign_shards` |
| build the stored key uri + '_r_' + shard | :func:`shard_key` |
| recover (uri, shard) from a stored key | :func:`parse_shard_key` |
| send shard i to partition i of exactly N | :func:`route_to_shards` |
| sort each shard by key in UTF-8 byte order | :func:`sort_shards` |
| write one SequenceFile per non-empty shard | :func:`write_sequence_files` |
| write a timestamped run and move the pointer after commit | :func:`write_run` |
| the whole pack: manifests in, one run out | :func:`pack` |
| read a run's records back (file, position, key, bytes) | :func:`read_sequence_files` |
"""

from shardpack.functions.keys import parse_shard_key, shard_key
from shardpack.operators.shards import (
    assign_shards, batch_uris, explode_batches, route_to_shards, sort_within_shards,
)
from shardpack.plans.pack import pack, write_run
from shardpack.sources.blobs import fetch_files, fetch_from_table
from shardpack.sources.manifests import read_manifest_files
from shardpack.sources.sequencefile import read_sequence_files, write_sequence_files

read_manifests = read_manifest_files
fetch_blobs = fetch_files
fetch_blobs_from_table = fetch_from_table
sort_shards = sort_within_shards

__all__ = [
    "read_manifests", "batch_uris", "explode_batches", "fetch_blobs", "fetch_blobs_from_table", "assign_shards",
    "shard_key", "parse_shard_key", "route_to_shards", "sort_shards", "write_sequence_files", "write_run", "pack",
    "read_sequence_files",
]
