"""Parse order lines delivered as delimited text into typed rows, with a quarantine.

Every value arrives as text. Values equal to a missing-value token become
null; the rest must parse, or the row goes to quarantine with the names of
the columns that failed. Columns bind by name in any order; extra columns
follow the 16 known ones unchanged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators.fact_sql import FACT_SALES_CTE
from retail_kpi.schema import LINE_COLUMNS

# Text that means "no value" in a delivered file (the usual CSV reader defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TEXT_COLUMNS = ["order_id", "ship_mode", "customer_name", "segment", "region", "city",
                "category", "sub_category", "product_name"]

FAILED = "failed_columns"


def _blank(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _parsers(c: Column) -> dict:
    """Per column: the parsed value (null when missing or unparsable)."""
    t = F.trim(c)
    as_double = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    whole = F.when(as_double == F.floor(as_double), as_double)
    return {
        "row_id": F.when(t.rlike(INTEGER_RE), t.try_cast("long")),
        "order_date": F.when(c.rlike(DATE_RE), c.try_cast("date")),
        "ship_date": F.when(c.rlike(DATE_RE), c.try_cast("date")),
        "quantity": F.when(whole.between(-2147483648, 2147483647), whole.cast("int")),
        "discount": as_double,
        "sales": as_double,
        "profit": as_double,
    }


def check_header(columns) -> None:
    """Fail when a known order-line column is missing from the header."""
    missing = [c for c in LINE_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"order-line feed lacks columns: {', '.join(missing)}")


def _failed_columns(text: DataFrame) -> Column:
    """Names of the non-missing values of a row that do not parse, in column order."""
    failures = []
    for name in LINE_COLUMNS:
        if name in TEXT_COLUMNS:
            continue
        raw = _blank(F.col(name).cast("string"))
        failures.append(F.when(raw.isNotNull() & _parsers(raw)[name].isNull(), F.lit(name)))
    return F.filter(F.array(*failures), lambda x: x.isNotNull())


def parse_feed(text: DataFrame) -> DataFrame:
    """Typed rows plus ``failed_columns``, the names of values that did not parse (empty when all did)."""
    check_header(text.columns)
    extras = [c for c in text.columns if c not in LINE_COLUMNS]
    # In steps, so that no value is parsed once for its column and once more for the list of failures.
    given = text.select(*[_blank(F.col(c).cast("string")).alias(c) for c in LINE_COLUMNS], *extras)
    others = [c for c in LINE_COLUMNS if c not in TEXT_COLUMNS]
    typed = given.withColumns({f"_typed_{c}": _parsers(F.col(c))[c] for c in others})
    failures = [F.when(F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull(), F.lit(c)) for c in others]
    return typed.select(*[F.col(c if c in TEXT_COLUMNS else f"_typed_{c}").alias(c) for c in LINE_COLUMNS], *extras,
                        F.filter(F.array(*failures), lambda x: x.isNotNull()).alias(FAILED))


def load_sales_feed(text: DataFrame) -> DataFrame:
    """Rows whose every value parses: the 16 typed columns, then any extra columns."""
    return parse_feed(text).filter(F.size(FAILED) == 0).drop(FAILED)


def quarantine(text: DataFrame) -> DataFrame:
    """Rows with a value that does not parse, as delivered, with the failed columns and the first of them."""
    check_header(text.columns)
    extras = [c for c in text.columns if c not in LINE_COLUMNS]
    rows = text.select(*LINE_COLUMNS, *extras, _failed_columns(text).alias(FAILED))
    return rows.filter(F.size(FAILED) > 0).withColumn("failed_column", F.col(FAILED)[0])


def read_text_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read delimited text with a header, every column as text, quotes doubled inside quoted fields.

    Spark takes the header of one file for all files of a folder. So files are read in groups
    with equal headers, and the groups are united by column name; a column that a file
    lacks is null. With ``multi_line`` off, fields hold no line breaks and a large file is
    split over several tasks.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line).option("nullValue", None).option("emptyValue", ""))
    groups: dict[tuple, list] = {}
    for file in sorted(reader.csv(path).inputFiles()):
        groups.setdefault(tuple(reader.csv(file).columns), []).append(file)
    if len(groups) < 2:
        return reader.csv(path)
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), [reader.csv(files) for files in groups.values()])


def read_sales_csv(spark: SparkSession, path: str, sep: str = ",", strict: bool = False, multi_line: bool = False) -> DataFrame:
    """Typed order lines from delimited text files with a header, bound by column name.

    Large files are split over tasks. Set ``multi_line`` where quoted fields hold line breaks; each file is then read by one task.

    Rows with an unparsable value are left out (``quarantine`` of
    ``read_text_csv`` lists them); with ``strict`` any such row is an error.
    """
    text = read_text_csv(spark, path, sep, multi_line)
    if strict:
        bad = quarantine(text).select("failed_column").limit(1).collect()
        if bad:
            raise ValueError(f"unparsable value in column {bad[0][0]} of {path}")
    return load_sales_feed(text)


def _sql_blank(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {c} NOT IN ({tokens}) THEN {c} END"


def _sql_parsed(c: str) -> str:
    v = _sql_blank(c)
    t = f"trim({v})"
    dec = f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"
    if c == "row_id":
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    if c in ("order_date", "ship_date"):
        return f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"
    if c == "quantity":
        return f"CASE WHEN {dec} = floor({dec}) THEN TRY_CAST({dec} AS INTEGER) END"
    if c in ("discount", "sales", "profit"):
        return dec
    return v


# Reference SQL of the feed parser over the text table line_feed: parsed rows only.
LOAD_SALES_FEED_SQL = (
    "WITH parsed AS (SELECT "
    + ", ".join(f"{_sql_parsed(c)} AS {c}" for c in LINE_COLUMNS)
    + ", source_file, "
    + " OR ".join(f"({_sql_blank(c)} IS NOT NULL AND {_sql_parsed(c)} IS NULL)"
                  for c in LINE_COLUMNS if c not in TEXT_COLUMNS)
    + " AS failed FROM line_feed) SELECT "
    + ", ".join(LINE_COLUMNS) + ", source_file FROM parsed WHERE NOT failed"
)


def _etl_cte() -> str:
    cte = FACT_SALES_CTE.replace("FROM order_lines", f"FROM ({LOAD_SALES_FEED_SQL}) AS parsed_feed")
    return cte.replace("extract_ts", "source_file")


# Reference SQL of the whole text-to-fact load over line_feed.
ETL_FEED_TO_FACT_SQL = _etl_cte() + "SELECT * FROM fact_sales"
