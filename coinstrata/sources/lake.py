"""Data lake layout: every table that jobs read or write, and its path under the lake root."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.operators import ticks, versions
from coinstrata.operators.selection import earliest_per_key, latest_per_key
from coinstrata.sources.catalog import GoldCatalog
from coinstrata.sources.changes import (
    MergeOnReadCalendarTable,
    MergeOnReadSnapshotTable,
    MergeOnReadTable,
)
from coinstrata.sources.files import list_files
from coinstrata.sources.prices import PricesTable
from coinstrata.sources.raw import RawFileStore
from coinstrata.sources.scratch import create_scratch_folder
from coinstrata.sources.snapshots import SnapshotTable, VersionedFolder
from coinstrata.sources.storage import Folder
from coinstrata.sources.tables import CalendarPartitionedTable, DatePartitionedTable

GOLD_DATABASE = "gold_layer"
LANDING_FOLDER = "raw"

# The most deeply nested date partitions are silver/prices/year=/month=/day=.
_DATE_FOLDER_DEPTH = 5


class Lake:
    """The tables under ``root``, which may be any location that Spark can write to.

    Gold tables are registered in the SQL catalog under ``database``. Raw files land in ``<root>/<landing_folder>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = GOLD_DATABASE,
        landing_folder: str = LANDING_FOLDER,
    ):
        self.spark = spark
        self.root = Folder(spark, root).path.rstrip("/")
        self.landing_folder = landing_folder

        self.raw = RawFileStore(spark, self.path(landing_folder))
        self.swept_files = self._dated(
            "state/swept_files", schemas.SWEPT_FILES, "landed_date"
        )

        self.prices = PricesTable(spark, self.path("silver/prices"))
        self.daily_latest = CalendarPartitionedTable(
            spark,
            self.path("silver/daily_latest"),
            schemas.DAILY_LATEST,
            "snapshot_date",
        )
        self.daily_prices = MergeOnReadCalendarTable(
            spark,
            self.path("silver/daily_prices"),
            schemas.DAILY_PRICES,
            "snapshot_date",
            versions.newest,
        )
        self.price_versions = self._dated(
            "silver/price_versions", schemas.PRICE_VERSIONS, "version_date"
        )
        self.ticks = self._dated("silver/ticks", schemas.PRICE_TICKS, "tick_date")
        self.last_volumes = self._dated(
            "state/last_volumes", schemas.LAST_VOLUMES, "through_date"
        )
        self.last_closes = self._dated(
            "state/last_closes", schemas.LAST_CLOSES, "through_date"
        )
        self.recent_snapshots = self._dated(
            "state/recent_snapshots", schemas.RECENT_SNAPSHOTS, "through_date"
        )

        self.market_leaders = self._gold(
            "market_leaders", schemas.MARKET_LEADERS, few_rows=True
        )
        self.liquidity_analysis = self._gold(
            "liquidity_analysis", schemas.LIQUIDITY_ANALYSIS, few_rows=True
        )
        self.coin_trends = self._gold(
            "coin_trends", schemas.COIN_TRENDS, few_rows=False
        )
        self.gold = {
            "market_leaders": self.market_leaders,
            "liquidity_analysis": self.liquidity_analysis,
            "coin_trends": self.coin_trends,
        }
        self.catalog = GoldCatalog(spark, database, self.path("gold"), self.gold)
        self.trend_state = self._snapshot("state/coin_trends", schemas.TREND_SUMMARIES)
        self.trend_summaries = self._dated(
            "state/trend_summaries", schemas.TREND_SUMMARIES, "through_date"
        )
        self.caught_up = VersionedFolder(spark, self.path("state/caught_up"))
        self.gold_lineage = self._dated(
            "monitoring/gold_lineage", schemas.GOLD_LINEAGE, "report_date"
        )

        self.return_model = VersionedFolder(spark, self.path("models/next_day_return"))
        self.direction_model = VersionedFolder(
            spark, self.path("models/price_direction")
        )
        self.outlook = self._dated("models/outlook", schemas.OUTLOOK, "target_date")
        self.anomaly_model = self._snapshot(
            "models/quote_anomalies", schemas.ANOMALY_MODEL
        )
        self.anomaly_scores = self._dated(
            "monitoring/anomaly_scores", schemas.ANOMALY_SCORES, "snapshot_date"
        )

        self.rejected_records = self._dated(
            "quarantine/records", schemas.REJECTED_RECORDS, "file_date"
        )
        self.rejected_revisions = self._dated(
            "quarantine/revisions", schemas.REJECTED_REVISIONS, "revised_date"
        )
        self.rejected_ticks = self._dated(
            "quarantine/ticks", schemas.REJECTED_TICKS, "received_date"
        )
        self.quality_metrics = self._dated(
            "monitoring/quality_metrics",
            schemas.QUALITY_METRICS,
            "snapshot_date",
            few_rows=True,
        )

        # Counts increase monotonically, so the latest version of a running aggregate has the highest tick count.
        self.feed_audit = self._live(
            "monitoring/feed_audit",
            schemas.FEED_AUDIT,
            ["hour_start"],
            ["delivery_count"],
        )
        self.hourly_candles = self._live(
            "live/hourly_candles", schemas.HOURLY_CANDLES, ["coin_id", "hour_start"]
        )
        self.sliding_stats = self._live(
            "live/sliding_stats", schemas.SLIDING_STATS, ["coin_id", "window_start"]
        )
        self.feed_bursts = self._live(
            "live/feed_bursts", schemas.FEED_BURSTS, ["coin_id", "slot_start"]
        )
        dedupe_trends = partial(
            latest_per_key, keys=["coin_id", "symbol"], order=["tick_count"]
        )
        self.live_trends = MergeOnReadSnapshotTable(
            spark, self.path("live/coin_trends"), schemas.LIVE_TRENDS, dedupe_trends
        )

        self.standings = self._live(
            "live/standings",
            schemas.STANDINGS,
            ["coin_id"],
            ticks.TICK_ORDER,
            "report_date",
        )
        self.live_leaders = self._dated(
            "live/market_leaders", schemas.LIVE_LEADERS, "report_date", few_rows=True
        )
        dedupe_alerts = partial(
            earliest_per_key,
            keys=["coin_id", "alert_date", "direction"],
            order=ticks.TICK_ORDER,
        )
        self.price_alerts = MergeOnReadTable(
            spark,
            self.path("live/price_alerts"),
            schemas.PRICE_ALERTS,
            "alert_date",
            dedupe_alerts,
        )
        self.feed_spans = MergeOnReadSnapshotTable(
            spark, self.path("live/feed_spans"), schemas.FEED_SPANS, ticks.join_spans
        )

    @classmethod
    def temporary(cls, spark: SparkSession, database: str | None = None) -> "Lake":
        """Create an empty lake that is deleted on application exit. It uses a unique database name by default."""
        return cls(
            spark,
            create_scratch_folder(spark, "lake").path,
            database or f"{GOLD_DATABASE}_{uuid4().hex}",
        )

    def path(self, subpath: str) -> str:
        return f"{self.root}/{subpath}"

    def list_objects(self) -> DataFrame:
        """Return an object store listing of every file in the lake, including markers and leftover temporary files."""
        files_df = list_files(self.spark, self.root, [""], _DATE_FOLDER_DEPTH)
        # Exclude the .crc checksum files that Hadoop writes on local disks; an object store would not have them.
        return files_df.filter(~F.col("path").rlike(r"(^|/)\.[^/]*\.crc\z")).select(
            F.regexp_replace("path", rf"\A\Q{self.landing_folder}\E/", "raw/").alias(
                "object_key"
            ),
            "size_bytes",
            "modified_at",
            F.lit(None).cast("string").alias("storage_class"),
        )

    def _gold(self, name: str, schema: str, few_rows: bool) -> DatePartitionedTable:
        return self._dated(f"gold/{name}", schema, "report_date", few_rows)

    def _dated(
        self, subpath: str, schema: str, date_column: str, few_rows: bool = False
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(subpath), schema, date_column, few_rows
        )

    def _live(
        self,
        subpath: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = ("tick_count",),
        date_column: str = "start_date",
    ) -> MergeOnReadTable:
        keep_latest = partial(latest_per_key, keys=[*keys, date_column], order=order)
        return MergeOnReadTable(
            self.spark, self.path(subpath), schema, date_column, keep_latest
        )

    def _snapshot(self, subpath: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(subpath), schema)
