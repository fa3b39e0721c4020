"""Input table definitions and schemas.

A data directory stores each table as `NAME.parquet` (a file or a directory of files) or, for tables
delivered that way, as a CSV export. NaN and infinite values are converted to null on read, so the
rest of the library only has to handle one kind of missing value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from wakeline.functions.numeric import nullify_non_finite
from wakeline.operators.splits import with_row_number
from wakeline.session import materialize
from wakeline.sources import files

# Maps column names to CSV headers where the two differ by more than case.
CSV_HEADERS = {
    "report_time": "time",
    "eta_raw": "etaRaw",
    "vessel_id": "vesselId",
    "port_id": "portId",
    "request_id": "ID",
    "request_time": "time",
    "shipping_line_id": "shippingLineId",
    "home_port": "homePort",
    "port_name": "name",
    "platitude": "latitude",
    "plongitude": "longitude",
}


@dataclass(frozen=True)
class Table:
    name: str
    columns: dict[str, str]
    csv_file: str | None = None
    csv_separator: str = ","
    row_number_column: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def parquet_path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, where: Column | str = "true"
    ) -> DataFrame:
        """Read the table from Parquet if it exists, otherwise from its CSV export.

        For Parquet, `where` is applied before non-finite values become null, to allow predicate pushdown. The
        predicate must therefore treat NaN and infinities like null, as a bounded range or equality check does.
        """
        path = self.parquet_path(data_dir)
        if self.csv_file and not files.exists(spark, path):
            return self.read_csv(spark, f"{data_dir}/{self.csv_file}").where(where)
        return self.nulled(spark.read.schema(self.schema).parquet(path).where(where))

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a CSV export, matching columns by header and ignoring extra columns.

        Exports without an ID column get consecutive IDs starting at 0, ordered by file name and then by line.
        """
        raw_df = spark.read.csv(path, header=True, sep=self.csv_separator)
        if self.row_number_column and self.row_number_column not in map(
            str.lower, raw_df.columns
        ):
            sort_cols = {
                "_file": col("_metadata.file_path"),
                "_block": col("_metadata.file_block_start"),
                "_line": monotonically_increasing_id(),
            }
            raw_df = with_row_number(
                materialize(raw_df.withColumns(sort_cols)),
                list(sort_cols),
                self.row_number_column,
            )
        typed_df = self.nulled(
            raw_df.select(
                *[self._csv_column(name, raw_df.columns) for name in self.columns]
            )
        )
        return materialize(typed_df) if self.row_number_column else typed_df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's Parquet files as a stream, including files added later."""
        path = self.parquet_path(data_dir)
        # The streaming file source accepts a directory or a glob pattern, but not the path of a single file.
        source_path = (
            path if files.is_dir(spark, path) else f"{data_dir}/{{{self.name}.parquet}}"
        )
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.nulled(
            spark.readStream.schema(self.schema).options(**options).parquet(source_path)
        )

    def nulled(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinite values with null in the table's double columns."""
        return df.withColumns(
            {
                name: nullify_non_finite(name)
                for name, sql_type in self.columns.items()
                if sql_type == "double"
            }
        )

    def _csv_column(self, name: str, headers: list[str]) -> Column:
        lowercase_headers = {header.lower() for header in headers}
        for header in (name, CSV_HEADERS.get(name, name)):
            if header.lower() in lowercase_headers:
                return col(header).cast(self.columns[name]).alias(name)
        raise ValueError(
            f"The CSV export of {self.name} lacks the column {CSV_HEADERS.get(name, name)}"
        )


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "vessel_id": "string",
    "request_time": "timestamp_ntz",
}
_FORECAST_SCHEMA = {
    "request_id": "bigint",
    **_double_columns("longitude_predicted", "latitude_predicted"),
}
_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

REPORTS = Table(
    "ais_train",
    {
        "report_id": "bigint",
        "vessel_id": "string",
        "report_time": "timestamp_ntz",
        **_double_columns("cog", "sog", "rot", "heading", "navstat"),
        "eta_raw": "string",
        **_double_columns("latitude", "longitude"),
        "port_id": "string",
    },
    csv_file="ais_train.csv",
    csv_separator="|",
    row_number_column="report_id",
)
REQUESTS = Table(
    "ais_test",
    _REQUEST_SCHEMA | _double_columns("scaling_factor"),
    csv_file="ais_test.csv",
)
SAMPLE_SUBMISSION = Table(
    "sample_submission", _FORECAST_SCHEMA, csv_file="ais_sample_submission.csv"
)
OBSERVED_POSITIONS = Table(
    "observed_positions",
    _REQUEST_SCHEMA | _double_columns("latitude", "longitude", "scaling_factor"),
    csv_file="observed_positions.csv",
)
SUBMISSIONS = Table("submissions", {"submission_name": "string"} | _FORECAST_SCHEMA)
VESSELS = Table(
    "vessels",
    {
        "vessel_id": "string",
        "shipping_line_id": "string",
        **_double_columns("ceu", "dwt", "gt", "nt", "breadth"),
        "home_port": "string",
    },
    csv_file="vessels.csv",
    csv_separator="|",
)
PORTS = Table(
    "ports",
    {
        "port_id": "string",
        "port_name": "string",
        **_double_columns("platitude", "plongitude"),
    },
    csv_file="ports.csv",
    csv_separator="|",
)
REPORT_LINES = Table("report_lines", _LINE_SCHEMA)
REQUEST_LINES = Table("request_lines", _LINE_SCHEMA)
SUBMISSION_LINES = Table("submission_lines", _LINE_SCHEMA)
MODEL_WEIGHTS = Table(
    "model_weights",
    {
        "weight_id": "bigint",
        "model_name": "string",
        "layer_no": "int",
        "output_name": "string",
        "input_name": "string",
        "steps_back": "int",
        "weight": "double",
    },
)
