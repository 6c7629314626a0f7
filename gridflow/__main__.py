"""Run one gridflow job from the command line and store its result.

    python -m gridflow landing_counts /data/bees --out /data/out/landing_counts \\
        --param window_seconds=900

Parameters that look like integers are passed to the job as integers; ``true``
and ``false`` are passed as such.
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gridflow.plans import batch, outputs, streams


def jobs() -> dict:
    found = {}
    for module in (batch, outputs, streams):
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def _value(text: str):
    if text in ("true", "false"):
        return text == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m gridflow", description="Run one gridflow job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="data folder holding the job's parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the result (parquet)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. window_seconds=900 or k=50")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (SparkSession.builder.appName(f"gridflow-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    result = known[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
