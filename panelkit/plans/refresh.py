"""The refresh job: stage the three feeds and republish the panel.

Stages run in dependency order (indicators, food, survey, then the panel).
Each staged table is written as a new complete version (see
:mod:`panelkit.sources.store`). A full refresh commits all its new versions
together, in one manifest append after the panel is written, so a failure at
any point raises and leaves every previous version current and readable; a
rerun simply writes new versions. The survey stage keeps its previous table
when no record arrived, and the panel then uses that table.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelkit.config import DEFAULT_CONFIG, PanelConfig
from panelkit.plans.food import area_labels, food_frame
from panelkit.plans.indicators import indicator_frame
from panelkit.plans.panel import panel_frame
from panelkit.plans.survey import (
    check_field_presence,
    field_presence_metrics,
    rejected_responses,
    survey_frame,
)
from panelkit.sources.store import TableStore, dataset_root
from panelkit.sources.tables import Feeds, economy_directory, focus_economies, landed_files

LOG = logging.getLogger("panelkit.refresh")

INDICATOR_TABLE = "indicator_table"
FOOD_TABLE = "food_table"
SURVEY_TABLE = "survey_table"
SURVEY_REJECTED = "survey_rejected"
PANEL_TABLE = "panel"
PANEL_INPUTS = "panel_inputs"

#: Raise this number with every change of how panel values are worked out, so
#: that stored panels are built anew.
PANEL_RULES = 2

STAGE_COUNTS_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
        StructField("rows_rejected", LongType()),
    ]
)


def panel_view(spark: SparkSession, folder: str, root: str | None = None) -> str:
    """Name of the catalogue view under which the panel of ``folder`` (or of
    the store at ``root``) is published. Each has its own."""
    return f"panel_{hashlib.sha1((root or dataset_root(spark, folder)).rstrip('/').encode()).hexdigest()[:12]}"


@dataclass
class StageResult:
    stage: str
    frame: DataFrame
    rows_read: int
    rows_written: int
    rows_rejected: int = 0
    extra: dict = field(default_factory=dict)


class Refresh:
    """Runs the staged loads and the panel against one landed-data folder.

    ``root`` is the store folder (default: a folder per dataset under
    ``spark.checkpoint.dir``).
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None, config: PanelConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.store = TableStore(spark, root or dataset_root(spark, folder))
        self.view = panel_view(spark, folder, root)
        self.config = config
        self.results: list[StageResult] = []
        # While a full run is in progress, finished versions wait here and
        # become current together at its end.
        self.pending: list | None = None

    def _write(self, df: DataFrame, name: str, **kw):
        res = self.store.write(df, name, commit=self.pending is None, **kw)
        if res is not None and self.pending is not None:
            self.pending.append(res)
        return res

    def _rows(self, df: DataFrame) -> int:
        return df.count()

    def stage_indicators(self) -> StageResult:
        f = self.feeds
        frame = indicator_frame(f.observations, focus_economies(f.countries, f.areas), self.config)
        res = self._write(frame, INDICATOR_TABLE)
        out = StageResult("indicator", self.spark.read.parquet(res.path), self._rows(f.table("indicator_obs")), res.rows_written)
        self.results.append(out)
        return out

    def stage_food(self) -> StageResult:
        f = self.feeds
        frame = food_frame(f.food_rows, area_labels(f.countries, f.areas), self.config)
        res = self._write(frame, FOOD_TABLE)
        out = StageResult("food", self.spark.read.parquet(res.path), self._rows(f.food_rows), res.rows_written)
        self.results.append(out)
        return out

    def stage_survey(self) -> StageResult:
        """Write the survey table unless no record arrived; rejected
        responses always go to their own side table. A required field absent
        from every record fails the stage before its commit."""
        f = self.feeds
        rejected = self._write(rejected_responses(f.survey_responses).drop("reason"), SURVEY_REJECTED)
        frame = survey_frame(f.survey_responses, self.config, with_keys=True)
        res = self._write(
            frame,
            SURVEY_TABLE,
            skip_if_empty=True,
            metrics=field_presence_metrics(self.config),
            validate=check_field_presence(self.config),
            drop=["record_keys"],
        )
        if res is not None:
            current, written = self.spark.read.parquet(res.path), res.rows_written
        elif self.store.exists(SURVEY_TABLE):
            current, written = self.store.read(SURVEY_TABLE), 0
        else:
            current, written = self.spark.createDataFrame([], frame.drop("record_keys").schema), 0
        out = StageResult("survey", current, self._rows(f.survey_responses), written, rejected.rows_written)
        self.results.append(out)
        return out

    def inputs(self) -> DataFrame:
        """What the panel depends on: the landed files, and its rules."""
        rules = f"panel rules {PANEL_RULES}: {self.config}"
        landed = landed_files(self.spark, self.feeds.folder, ["countries", "areas", "indicator_obs", "food_rows", "survey_responses"])
        return landed.unionByName(self.spark.createDataFrame([(rules, None, None)], landed.schema))

    def build(self) -> DataFrame:
        """Stage all feeds and write the new panel, without making any of it
        current: readers keep the previous versions until :meth:`release`."""
        self.pending = []
        # Listed first: what lands during the run makes the panel out of date.
        self._write(self.inputs(), PANEL_INPUTS)
        ind = self.stage_indicators()
        food = self.stage_food()
        survey = self.stage_survey()
        for r in self.results:
            LOG.info("stage %s: read %d rows, wrote %d, rejected %d", r.stage, r.rows_read, r.rows_written, r.rows_rejected)
        f = self.feeds
        panel = panel_frame(ind.frame, food.frame, survey.frame, economy_directory(f.countries, f.areas), self.config)
        return self.spark.read.parquet(self._write(panel, PANEL_TABLE).path)

    def release(self) -> DataFrame:
        """Make everything built current at once and publish the panel."""
        self.store.commit(self.pending or [])
        self.pending = None
        return self.store.publish_view(PANEL_TABLE, self.view)

    def run(self) -> DataFrame:
        self.build()
        return self.release()

    def counts(self) -> DataFrame:
        rows = [(r.stage, r.rows_read, r.rows_written, r.rows_rejected) for r in self.results]
        return self.spark.createDataFrame(rows, STAGE_COUNTS_SCHEMA)


def published_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the last committed panel of ``folder`` (found through the
    store's manifest) again and return it; use it where the catalogue is not
    kept between applications."""
    refresh = Refresh(spark, folder, root)
    return refresh.store.publish_view(PANEL_TABLE, refresh.view)


def current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The published panel; it is refreshed first if its input files or
    rules are not those that it was built with."""
    refresh = Refresh(spark, folder)
    if refresh.store.exists(PANEL_INPUTS):
        landed, used = refresh.inputs(), refresh.store.read(PANEL_INPUTS)
        if landed.exceptAll(used).isEmpty() and used.exceptAll(landed).isEmpty():
            return refresh.store.read(PANEL_TABLE)
    return refresh.run()


def refresh_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the three staged tables and republish the panel; returns the
    published panel."""
    return Refresh(spark, folder).run()


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staged tables, then fuse them into the published panel."""
    return Refresh(spark, folder).run()


def publish_panel_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the panel as a new version and point the stable view at it."""
    return Refresh(spark, folder).run()


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and written (and rejected) by each staged load."""
    r = Refresh(spark, folder)
    r.stage_indicators()
    r.stage_food()
    r.stage_survey()
    return r.counts()
