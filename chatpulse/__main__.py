"""Run one job and write its result as Parquet, or run the scoring service until it is stopped.

    python -m chatpulse JOB DATA_DIR OUTPUT [--master local[8]]
    python -m chatpulse --list
    python -m chatpulse serve DATA_DIR OUTPUT --brokers HOST:PORT --topic chat-messages
"""

from __future__ import annotations

import argparse
import sys

from chatpulse.plans import get_job, job_names
from chatpulse.plans.scoring import load_lexicon
from chatpulse.session import build_session
from chatpulse.sources.topic import BATCH_BYTES, BATCH_OFFSETS, file_topic_stream, kafka_topic_stream
from chatpulse.streaming.scoring import index_writer
from chatpulse.streaming.service import start_chat_service


def serve(argv: list[str]) -> int:
    """The service: topic in; store or index, scored topic and quarantine out. DATA_DIR holds the
    lexicon and, without brokers, the topic as files; OUTPUT keeps results and checkpoint."""
    parser = argparse.ArgumentParser(prog="chatpulse serve", description=serve.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--brokers", help="Kafka brokers; without them the topic is read and published as files")
    parser.add_argument("--topic", default="chat-messages")
    parser.add_argument("--scored-topic", default="scored-messages")
    parser.add_argument("--index-format", help="Spark format of a document index that replaces the store")
    parser.add_argument("--index-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--index-id-option", help="the index option that names the column with the document id")
    parser.add_argument("--max-offsets", type=int, default=BATCH_OFFSETS, help="most records of a micro-batch from brokers")
    parser.add_argument("--max-bytes", type=int, default=BATCH_BYTES, help="most bytes of a micro-batch from files; a larger file comes alone")
    parser.add_argument("--until-empty", action="store_true", help="stop when all present records are handled")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name="chatpulse-service")
    source = (kafka_topic_stream(spark, args.brokers, args.topic, max_offsets_per_trigger=args.max_offsets) if args.brokers
              else file_topic_stream(spark, args.data_dir, max_bytes_per_trigger=args.max_bytes))
    index = args.index_format and index_writer(args.index_format, dict(o.split("=", 1) for o in args.index_option), args.index_id_option)
    start_chat_service(source, load_lexicon(spark, args.data_dir), args.output, index, args.brokers, args.scored_topic,
                       available_now=args.until_empty).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        return serve(argv[1:])
    parser = argparse.ArgumentParser(prog="chatpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = build_session(master=args.master, app_name=f"chatpulse-{args.job}")
    try:
        get_job(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
