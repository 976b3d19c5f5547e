"""Map vehicle type counts from any source to a common schema, based only on their headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from fleetmix.functions.counts import finite_or_null, parse_number
from fleetmix.functions.sql import aliased_exprs, literal
from fleetmix.functions.text import normalise_headers
from fleetmix.sources.csv import read_any_table
from fleetmix.sources.stages import load_stage, save_stage
from fleetmix.sources.workbooks import TYPE_SHEET_LAYOUT

TYPE_RECORDS_STAGE = "type_lines"
TYPE_RECORDS_SCHEMA = "uf string, qtde double, tipo string, ano string"


def harmonize_types(df: DataFrame, year: str | None = None) -> DataFrame:
    """Map every input row to the columns `uf`, `qtde`, `tipo` and `ano`.

    Header matching ignores case, accents and punctuation. Headers must include `uf`, one that
    starts with `qtd`, one that starts with `tipo`, and `ano` unless `year` is given. Counts that
    are blank, or strings not in decimal notation, become null. Other strings are unchanged, except
    that empty ones become null.
    """
    target_fields = [
        "ano" if name == "ano" else TYPE_SHEET_LAYOUT.role_of(name)
        for name in normalise_headers(df.columns)
    ]
    renamed = df.toDF(*(f"column_{index}" for index in range(len(target_fields))))

    def resolve_column(field: str) -> str:
        headers = [
            header
            for header, target in zip(df.columns, target_fields)
            if target == field
        ]
        if not headers:
            raise ValueError(f"Missing header {field!r} among {df.columns}")
        if len(headers) > 1:
            raise ValueError(
                f"Ambiguous header {field!r}: it could be any of {headers}"
            )
        return renamed.columns[target_fields.index(field)]

    def build_string_expr(field: str) -> str:
        return f"nullif(string({resolve_column(field)}), '')"

    count_column = resolve_column("qtde")
    if isinstance(renamed.schema[count_column].dataType, NumericType):
        count_expr = finite_or_null(f"double({count_column})")
    else:
        count_expr = parse_number(f"btrim(string({count_column}), ' \\t')")
    year_expr = build_string_expr("ano") if year is None else literal(year)
    return renamed.select(
        *aliased_exprs(
            uf=build_string_expr("uf"),
            qtde=count_expr,
            tipo=build_string_expr("tipo"),
            ano=year_expr,
        )
    )


def run_export_ingest(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load type counts from CSV or Parquet into a staging table, normalizing their headers."""
    save_stage(
        harmonize_types(read_any_table(spark, input_path)),
        output_dir,
        TYPE_RECORDS_STAGE,
    )
    return load_stage(spark, output_dir, TYPE_RECORDS_STAGE, TYPE_RECORDS_SCHEMA)
