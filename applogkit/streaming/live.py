"""The two live jobs of the bus, run together from one configuration.

The city counter and the raw archiver read the same topics independently, each from its
own saved position. Everything they keep lies under one shared folder:
``<folder>/<job>/output`` and ``<folder>/<job>/checkpoint``.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applogkit.config import MAX_RATE_PER_PARTITION
from applogkit.sources.streams import bus_file_stream, kafka_bus_stream, kafka_partitions
from applogkit.streaming import archive, city_counter, intake

CITY_COUNTER, RAW_ARCHIVER = "city-counter", "raw-archiver"


@dataclass(frozen=True)
class LiveConfig:
    """What the live jobs read, how fast, and where they keep their results.

    ``topics`` is a comma-separated list. Records come from the brokers
    ``bootstrap_servers`` or, without any, from Parquet files that land in ``landed``.
    """

    folder: str
    topics: str
    bootstrap_servers: str | None = None
    landed: str | None = None
    records_per_second: int = MAX_RATE_PER_PARTITION
    counter_seconds: int = 5
    archive_seconds: int = 60

    def __post_init__(self) -> None:
        if bool(self.bootstrap_servers) == bool(self.landed):
            raise ValueError("name either bootstrap_servers or landed")

    @staticmethod
    def read(path: str) -> LiveConfig:
        """The configuration in a JSON file whose names are those of the fields."""
        with open(path, encoding="utf-8") as file:
            return LiveConfig(**json.load(file))

    def output(self, job: str) -> str:
        return f"{self.folder.rstrip('/')}/{job}/output"


def records_per_trigger(partitions: int, seconds: int, records_per_second: int = MAX_RATE_PER_PARTITION) -> int:
    """Most records of one trigger, at a rate that holds for each partition."""
    return max(1, partitions) * seconds * records_per_second


def _bus(spark: SparkSession, config: LiveConfig, seconds: int) -> DataFrame:
    if config.landed:
        topics = [t.strip() for t in config.topics.split(",")]
        return bus_file_stream(spark, config.landed).where(F.col("topic").isin(topics))
    partitions = kafka_partitions(spark, config.bootstrap_servers, config.topics)
    return kafka_bus_stream(spark, config.bootstrap_servers, config.topics,
                            max_offsets_per_trigger=records_per_trigger(partitions, seconds, config.records_per_second))


def start(spark: SparkSession, config: LiveConfig, drain: bool = False) -> dict[str, StreamingQuery]:
    """Start both jobs where they stopped; with ``drain`` they end once they have read what is there."""
    queries = {}
    for job, seconds, run in ((CITY_COUNTER, config.counter_seconds, city_counter.start_city_counter),
                              (RAW_ARCHIVER, config.archive_seconds, archive.start_archive_stream)):
        trigger = {"availableNow": True} if drain else {"processingTime": f"{seconds} seconds"}
        queries[job] = run(_bus(spark, config, seconds), config.output(job), f"{config.folder.rstrip('/')}/{job}/checkpoint", trigger)
    return queries


def stop(queries: dict[str, StreamingQuery]) -> None:
    """Stop the jobs after the batch that each is running.

    Should a batch begin in the very moment of stopping, the next start repeats it.
    """
    for query in queries.values():
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.1)
        query.stop()


def run_until_stopped(spark: SparkSession, config: LiveConfig) -> None:
    """Run both jobs until the process is interrupted or one of them fails, which stops the other and raises."""
    queries = start(spark, config)
    try:
        while all(query.isActive for query in queries.values()):
            time.sleep(1)
    except KeyboardInterrupt:
        pass
    finally:
        stop(queries)
    for query in queries.values():
        if query.exception():
            raise query.exception()


def intake_of_jobs(spark: SparkSession, config: LiveConfig) -> DataFrame:
    """Per job and partition: records read, the next offset to read, and how many records the job used."""
    reports = [intake.intake_report(spark, f"{config.output(job)}/intake").select(F.lit(job).alias("job"), "*") for job in (CITY_COUNTER, RAW_ARCHIVER)]
    return reports[0].unionByName(reports[1])
