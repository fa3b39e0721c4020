"""Build scaled training windows from raw reports and persist them in a staging folder for reuse across jobs."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, flatten, get, size, zeroifnull

from wakeline.arguments import require_choice, require_positive_int
from wakeline.functions.ais import MEASUREMENTS
from wakeline.functions.geo import COORDINATES
from wakeline.operators import features
from wakeline.operators.ordered import OrderedGroups, total
from wakeline.operators.scaling import SCALER_KINDS, Scaler, column_statistics
from wakeline.operators.splits import (
    TRAIN,
    VALIDATION,
    holdout_size,
    in_holdout,
    in_subset,
    subset_label,
)
from wakeline.operators.statistics import content_digest
from wakeline.operators.tracks import TRACK_ORDER, VESSEL_KEY
from wakeline.operators.windows import (
    explode_window_runs,
    sliding_windows,
    window_counts,
    window_runs,
    with_id_ranges,
)
from wakeline.session import map_concurrently, materialize, run_concurrently
from wakeline.sources.store import Store, Version

log = logging.getLogger(__name__)

WINDOW_KINDS = ("basic", "n_in_1_out", "n_in_m_out")
# Maps each staged table name to the `WindowSet` field it stores.
STAGE_TABLES = {"windows": "runs"} | {
    name: name for name in ("scaler_parameters", "forecast_rows", "positions")
}


class FeatureLayout(NamedTuple):
    """The feature columns of a window and the SQL predicate that selects trainable rows."""

    build: Callable[[DataFrame], OrderedGroups]
    trainable: str
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    scaled: tuple[str, ...]


FEATURE_LAYOUTS = {
    "moves": FeatureLayout(
        features.move_features,
        "complete",
        features.INPUTS,
        features.OUTPUTS,
        features.SCALED,
    ),
    "absolute": FeatureLayout(
        features.absolute_features,
        f"origin = '{features.REPORT}'",
        features.ABSOLUTE_INPUTS,
        MEASUREMENTS,
        features.ABSOLUTE_INPUTS,
    ),
}


@dataclass(frozen=True)
class WindowSpec:
    """Configuration for building a set of windows."""

    layout: str = "moves"
    length: int = 8
    target_length: int = 1
    scaler: str = "standard"

    def __post_init__(self) -> None:
        require_choice("layout", self.layout, FEATURE_LAYOUTS)
        require_choice("scaler", self.scaler, SCALER_KINDS)
        require_positive_int("length", self.length)
        require_positive_int("target_length", self.target_length)


def window_lengths(kind: str, length: int, target_length: int) -> tuple[int, int]:
    """Return a window kind's input and target lengths. Both are 1 for `basic`; `n_in_1_out` has one target row."""
    require_choice("window kind", kind, WINDOW_KINDS)
    require_positive_int("length", length)
    require_positive_int("target_length", target_length)
    return (1 if kind == "basic" else length), (
        target_length if kind == "n_in_m_out" else 1
    )


class WindowCounts(NamedTuple):
    train_windows: int
    validation_windows: int
    dropped_vessels: int


class WindowRanges(NamedTuple):
    """Window counts and per-vessel window ID ranges (`min_id` to `max_id`) for given input and target lengths."""

    length: int
    target_length: int
    counts: WindowCounts
    ids: DataFrame


@dataclass(frozen=True)
class WindowSet:
    """The tables needed for training and forecasting, either as lazy plans or read from a stage.

    * `runs`: the scaled windows in `window_runs` format, whose size is nearly independent of window length;
    * `scaler_parameters`: the `column_statistics` of the training rows;
    * `forecast_rows`: the scaled requests and each requested vessel's latest reports;
    * `positions`: every report's unscaled position.

    `build_id` uniquely identifies the build, so that a model is only used with the scaler it was trained with.
    """

    spec: WindowSpec
    counts: WindowCounts
    build_id: str
    runs: DataFrame
    scaler_parameters: DataFrame
    forecast_rows: DataFrame
    positions: DataFrame

    @property
    def layout(self) -> FeatureLayout:
        return FEATURE_LAYOUTS[self.spec.layout]

    @property
    def windows(self) -> DataFrame:
        """One row per window: `window_id`, `vessel_id`, `target_id`, `subset` and flat scaled arrays `x` and `y`."""
        shape = (
            len(self.layout.inputs),
            len(self.layout.outputs),
            self.spec.length,
            self.spec.target_length,
        )
        windows = explode_window_runs(self.runs, size("target_ids"), *shape)
        target_id = get("target_ids", "offset").alias("target_id")
        return windows.select("window_id", *VESSEL_KEY, target_id, "subset", "x", "y")

    def scaler(self) -> Scaler:
        return Scaler.from_statistics(self.scaler_parameters, self.spec.scaler)


@dataclass(frozen=True)
class FeatureStage:
    """Unscaled features for all reports and requests, bucketed by track.

    Computing the features takes one shuffle. Windows for any length and scaler are then built from the stored
    buckets, where a hot vessel's track remains split across many buckets. `_trainable_rows` is the running count
    of trainable rows within each track.
    """

    layout: FeatureLayout
    tracks: OrderedGroups
    positions: DataFrame

    @classmethod
    def of(
        cls, reports: DataFrame, requests: DataFrame, layout_name: str = "moves"
    ) -> Self:
        layout = FEATURE_LAYOUTS[layout_name]
        feature_rows = layout.build(
            features.union_reports_and_requests(reports, requests)
        )
        tracks = feature_rows.running(
            _trainable_rows=total(expr(layout.trainable).cast("int"))
        ).stored(reports.count())
        return cls(
            layout, tracks, reports.select(*VESSEL_KEY, *TRACK_ORDER, *COORDINATES)
        )

    @property
    def rows(self) -> DataFrame:
        return self.tracks.rows.drop("_trainable_rows")

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.where(self.layout.trainable)

    def window_ranges(self, length: int, target_length: int = 1) -> WindowRanges:
        reports = self.rows.where(~features.is_request())
        ranges = materialize(
            with_id_ranges(
                window_counts(reports, length, target_length, self.layout.trainable)
            )
        )
        num_windows, dropped_vessels = ranges.agg(
            zeroifnull(F.sum("windows")), count_if("dropped")
        ).first()
        log.info(
            "%d windows; %d vessels are too short to give one",
            num_windows,
            dropped_vessels,
        )
        counts = WindowCounts(
            num_windows - holdout_size(num_windows),
            holdout_size(num_windows),
            dropped_vessels,
        )
        return WindowRanges(
            length,
            target_length,
            counts,
            ranges.select(*VESSEL_KEY, "min_id", "max_id"),
        )

    def runs(
        self, ranges: WindowRanges, scaled_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return the windows in `window_runs` format, replacing features with `scaled_cols` if provided."""
        trainable = self.tracks.where(expr(self.layout.trainable))
        trainable = trainable.with_columns(
            row_no=col("_trainable_rows") - 1, **scaled_cols or {}
        )
        # Use a shuffle hash join, since a sort-merge join would sort all rows again.
        trainable = trainable.attach(ranges.ids.hint("shuffle_hash"))
        lengths = ranges.length, ranges.target_length
        return window_runs(
            trainable,
            self.layout.inputs,
            self.layout.outputs,
            *lengths,
            ranges.counts.train_windows,
        )

    def windows(self, ranges: WindowRanges) -> DataFrame:
        """Return one row per window, with unscaled values.

        Window IDs are assigned consecutively by vessel, and the last 20% form the validation set.
        """
        trainable = self.tracks.where(expr(self.layout.trainable))
        windows = sliding_windows(
            trainable,
            self.layout.inputs,
            self.layout.outputs,
            ranges.length,
            ranges.target_length,
        )
        numbered = windows.attach(ranges.ids).with_columns(
            window_id=col("min_id") + col("start_no")
        )
        num_windows = ranges.counts.train_windows + ranges.counts.validation_windows
        return numbered.rows.select(
            "window_id",
            "vessel_id",
            col("row_id").alias("target_id"),
            subset_label(in_holdout("window_id", num_windows)).alias("subset"),
            flatten("x").alias("x"),
            flatten("y").alias("y"),
        )

    def forecast_rows(self, length: int) -> DataFrame:
        return features.forecast_rows(self.rows, length)


def build_windows(
    reports: DataFrame, requests: DataFrame, spec: WindowSpec
) -> WindowSet:
    """Compute the features, fit the scaler and return the lazily evaluated windows."""
    stage = FeatureStage.of(reports, requests, spec.layout)
    statistics, ranges = run_concurrently(
        reports.sparkSession,
        lambda: materialize(
            column_statistics(stage.training_rows, stage.layout.scaled)
        ),
        lambda: stage.window_ranges(spec.length, spec.target_length),
    )
    scaler = Scaler.from_statistics(statistics, spec.scaler)
    return WindowSet(
        spec,
        ranges.counts,
        build_id=uuid.uuid4().hex,
        runs=stage.runs(
            ranges, {name: scaler.apply(name) for name in stage.layout.scaled}
        ),
        scaler_parameters=statistics,
        forecast_rows=scaler.transform(stage.forecast_rows(spec.length)),
        positions=stage.positions,
    )


def compute_input_digests(reports: DataFrame, requests: DataFrame) -> dict[str, dict]:
    """Compute the `content_digest` of both tables so that later runs can detect input changes."""
    digests = map_concurrently(
        reports.sparkSession, content_digest, (reports, requests)
    )
    return dict(zip(("reports", "requests"), digests))


def find_stage(
    store: Store, spec: WindowSpec, input_digests: dict | None = None
) -> WindowSet | None:
    """Return the staged windows if they are intact and match `spec` and any given `input_digests`, otherwise None.

    Starting a rebuild invalidates the previous stage, since its input may have changed.
    """
    version = store.newest()
    if (
        version is None
        or store.was_interrupted()
        or version.facts.get("spec") != asdict(spec)
    ):
        return None
    if "target_ids" not in version.schema("windows").names:
        log.info("The stage in %s does not hold its windows as runs", store.folder)
        return None
    if input_digests and version.facts.get("inputs") != input_digests:
        log.info(
            "The stage in %s was not built from these reports and requests",
            store.folder,
        )
        return None
    return _read_stage(version, spec) if version.is_intact() else None


def write_stage(
    store: Store, window_set: WindowSet, input_digests: dict | None = None
) -> WindowSet:
    """Commit the windows to the store and return them as read from the new version."""
    metadata = {
        "spec": asdict(window_set.spec),
        "counts": window_set.counts._asdict(),
        "build_id": window_set.build_id,
        "inputs": input_digests,
    }
    tables = {name: getattr(window_set, field) for name, field in STAGE_TABLES.items()}
    return _read_stage(store.commit(tables, **metadata), window_set.spec)


def ensure_stage(
    store: Store,
    reports: DataFrame,
    requests: DataFrame,
    spec: WindowSpec,
    refresh: bool = False,
) -> tuple[WindowSet, str]:
    """Reuse a matching stage or build a new one. Return it with the outcome, `reused` or `built`.

    With `refresh`, both tables are scanned, and a stage is reused only if a refresh built it from the same data.
    """
    input_digests = compute_input_digests(reports, requests) if refresh else None
    if staged := find_stage(store, spec, input_digests):
        return staged, "reused"
    return (
        write_stage(store, build_windows(reports, requests, spec), input_digests),
        "built",
    )


class RefreshResult(NamedTuple):
    """The outcome of a refresh and a summary of the persisted stage. `means` holds the scaler's mean per feature."""

    outcome: str
    train_windows: int
    validation_windows: int
    forecast_rows: int
    means: dict[str, float | None]


def refresh_stage(
    reports: DataFrame,
    requests: DataFrame,
    stage_dir: str,
    spec: WindowSpec = WindowSpec(),
) -> RefreshResult:
    """Rebuild the stage in `stage_dir` if the reports or requests have changed; otherwise reuse it."""
    staged, outcome = ensure_stage(
        Store(reports.sparkSession, stage_dir), reports, requests, spec, refresh=True
    )
    subset_counts = staged.windows.agg(
        *(count_if(in_subset(name)) for name in (TRAIN, VALIDATION))
    ).first()
    means = dict(staged.scaler_parameters.select("feature", "mean_value").collect())
    return RefreshResult(outcome, *subset_counts, staged.forecast_rows.count(), means)


def _read_stage(version: Version, spec: WindowSpec) -> WindowSet:
    tables = {field: version.read(name) for name, field in STAGE_TABLES.items()}
    return WindowSet(
        spec,
        WindowCounts(**version.facts["counts"]),
        version.facts["build_id"],
        **tables,
    )
