"""Run the real-time metrics service until either query stops.

    python -m cartpulse.streaming OUTPUT_ROOT --servers HOST:PORT --topic NAME [--watermark "10 minutes"]
    python -m cartpulse.streaming OUTPUT_ROOT --path TOPIC_FILES [--available-now]

Hot-item and behavior-count changelogs go to OUTPUT_ROOT/hot_products and
OUTPUT_ROOT/behavior_stats; checkpoints to OUTPUT_ROOT/_checkpoints.  Restarting with
the same OUTPUT_ROOT resumes from the checkpoints.
"""

from __future__ import annotations

import argparse

from cartpulse.session import build_session
from cartpulse.sources.topic import topic_stream
from cartpulse.streaming.jobs import TRIGGER, start_realtime_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartpulse.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("output_root")
    parser.add_argument("--servers")
    parser.add_argument("--topic")
    parser.add_argument("--path", help="topic files to read instead of a broker")
    parser.add_argument("--trigger", default=TRIGGER)
    parser.add_argument("--watermark", default=None)
    parser.add_argument("--behavior-window", default="5 minutes")
    parser.add_argument("--max-per-trigger", type=int, default=None)
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)

    spark = build_session("cartpulse-realtime")
    messages = topic_stream(
        spark, servers=args.servers, topic=args.topic, path=args.path, max_per_trigger=args.max_per_trigger
    )
    job = start_realtime_job(
        messages,
        args.output_root,
        behavior_window=args.behavior_window,
        watermark=args.watermark,
        trigger=args.trigger,
        available_now=args.available_now,
    )
    try:
        if args.available_now:
            job.await_all()
        else:
            job.await_any()
    finally:
        job.stop()


if __name__ == "__main__":
    main()
