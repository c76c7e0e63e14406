"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tvaudience.zip tvaudience/__main__.py audience_report s3://topics s3://out/audience
    python -m tvaudience audience_report /data/topics /data/out/audience

Batch jobs come from :mod:`tvaudience.plans.jobs`, streaming jobs (which
drain their topics and return what they wrote) from
:mod:`tvaudience.streaming.jobs` and :mod:`tvaudience.streaming.arrivals`.
"""

from __future__ import annotations

import argparse
import inspect

from tvaudience.plans import jobs as batch_jobs
from tvaudience.session import build_session
from tvaudience.streaming import arrivals as arrival_jobs
from tvaudience.streaming import jobs as stream_jobs
from tvaudience.streaming.runner import StreamPaths, Trigger


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir)."""
    found = {}
    for module in (batch_jobs, stream_jobs, arrival_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and name != "arriving_reports":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tvaudience", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir", help="folder with one Parquet table per topic")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--stream-dir", help="folder of a streaming job, to resume where its last run ended")
    parser.add_argument("--every", help='run a streaming job on a timer, such as "1 minute", until it is stopped')
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tvaudience-{args.job}")
    job, options = available_jobs()[args.job], {}
    if args.stream_dir:
        options["paths"] = StreamPaths(f"{args.stream_dir}/output", f"{args.stream_dir}/checkpoint")
    if args.every:
        options["trigger"] = Trigger(args.every)
    job(spark, args.tables_dir, **options).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
