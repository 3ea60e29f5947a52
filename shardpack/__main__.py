"""Command line: ``python -m shardpack MANIFEST... APPROX_FILES NUM_SHARDS ROOT``.

The positional arguments are one or more manifest paths, the approximate file count (accepted
and checked; it sizes URI batches, not the pack), the shard count (below 1 means 1) and the
output root.  Exit status is 0 on success, 1 when the
pack fails and 2 when fewer than four arguments are given.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    parser = argparse.ArgumentParser(prog="shardpack", description=__doc__.splitlines()[0])
    parser.add_argument("--base-dir", help="directory that relative URIs are read from")
    parser.add_argument("--mount-dir", help="directory under which absolute local paths are read")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--run-ts", help="run time, ISO 8601 (default: now, UTC)")
    opts, rest = parser.parse_known_args(args)
    if len(rest) < 4:
        print("usage: shardpack MANIFEST... APPROX_FILES NUM_SHARDS ROOT", file=sys.stderr)
        return 2
    manifests, approx, shards, root = rest[:-3], rest[-3], rest[-2], rest[-1]
    try:
        int(approx)
        num_shards = int(shards)
    except ValueError:
        print(f"counts must be integers: {approx!r} {shards!r}", file=sys.stderr)
        return 2
    from shardpack.plans.pack import pack
    from shardpack.session import build_session

    spark = build_session("shardpack", opts.master)
    try:
        run = pack(spark, manifests, max(1, num_shards), root, opts.run_ts, opts.base_dir, opts.mount_dir)
    except Exception as exc:
        print(f"pack failed: {exc}", file=sys.stderr)
        return 1
    print(run)
    return 0


if __name__ == "__main__":
    sys.exit(main())
