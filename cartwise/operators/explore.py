"""The explore listing: purchase lines joined to both dimensions, filtered by
household, sorted by a chosen column with a total tie-break, and cut into
1,000-row pages.

The page's "group by" choice only sets the sort column; nothing is grouped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators.ordering import number_rows, slice_in_order

PER_PAGE = 1000

# Sort choices offered by the explore page, mapped to listing columns.
SORT_COLUMNS = {
    "HSHD_NUM": "hshd_num",
    "BASKET_NUM": "basket_num",
    "PURCHASE": "purchase",
    "PRODUCT_NUM": "product_num",
    "DEPARTMENT": "department",
    "COMMODITY": "commodity",
}
DEFAULT_SORT = "HSHD_NUM"

# Tie-break after the chosen column: all nine purchase columns.
TIE_BREAK = [
    "hshd_num", "basket_num", "purchase", "product_num", "spend", "units", "store_r",
    "week_num", "year",
]

# Rows of a dimension that every task may hold (about 600 MB of households).
BROADCAST_ROWS = 3_000_000

_DIGITS = re.compile(r"[0-9]+")
_MAX_KEY = 2**63 - 1


def parse_household_argument(argument: str | None) -> int | None:
    """A typed-in household filter: ASCII digits after trimming, else no filter."""
    if argument is None:
        return None
    text = argument.strip()
    if not _DIGITS.fullmatch(text):
        return None
    return int(text)


def star_join(lines: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines inner-joined to households and products, 21 explore columns.

    Lines with a null or unknown household or product drop out; repeats stay.
    Spark broadcasts a dimension while its size allows; beyond that it splits the
    shuffle partitions of households with very many lines at run time.
    """
    joined = lines.join(products, "product_num").join(households, "hshd_num")
    return joined.select(*schemas.EXPLORE_COLUMNS)


def household_filter(listing: DataFrame, argument: str | None) -> DataFrame:
    """Restrict the listing to one household when the argument names one."""
    household = parse_household_argument(argument)
    if household is None:
        return listing
    if household > _MAX_KEY:
        return listing.where(F.lit(False))
    return listing.where(F.col("hshd_num") == F.lit(household).cast("long"))


def filtered_listing(lines: DataFrame, households: DataFrame, products: DataFrame,
                     argument: str | None) -> DataFrame:
    """The filter is applied to the fact rows before the joins, so it reaches the scan."""
    household = parse_household_argument(argument)
    if household is not None:
        lines = household_filter(lines, argument)
        households = household_filter(households, argument)
    return star_join(lines, households, products)


def sort_order(sort_by: str | None) -> list[Column]:
    """The chosen column, then the nine purchase columns, ascending, nulls first."""
    column = SORT_COLUMNS.get(sort_by or "", SORT_COLUMNS[DEFAULT_SORT])
    names = [column] + TIE_BREAK
    return [F.col(n).asc_nulls_first() for n in names]


def number_listing(listing: DataFrame, sort_by: str | None, pos_col: str,
                   dimensions: Sequence[DataFrame] = ()) -> DataFrame:
    """The whole listing with its positions in sort order.

    ``dimensions`` are the tables, key column first, that the listing was joined from. Their
    attributes are left out of the sort and looked up afterwards, so that rows are shuffled
    and stored without them. Attributes of a very large table, or of one whose keys repeat,
    stay with the rows.
    """
    order = [SORT_COLUMNS.get(sort_by or "", SORT_COLUMNS[DEFAULT_SORT]), *TIE_BREAK]
    lookups = []
    for table in dimensions:
        key = table.columns[0]
        rows, keys = table.agg(F.count("*"), F.count_distinct(key)).first()
        if rows == keys <= BROADCAST_ROWS:
            lookups.append(table.select(key, *[c for c in table.columns if c not in order]))
    late = {c for table in lookups for c in table.columns[1:]}
    numbered = number_rows(listing.drop(*late), sort_order(sort_by), pos_col)
    for table in lookups:
        numbered = numbered.join(F.broadcast(table), table.columns[0])
    return numbered.select(pos_col, *schemas.EXPLORE_COLUMNS)


def explore_sort(listing: DataFrame, sort_by: str | None = DEFAULT_SORT,
                 dimensions: Sequence[DataFrame] = ()) -> DataFrame:
    """The whole listing numbered in sort order: row_pos and the 21 columns.

    For ``dimensions`` see :func:`number_listing`.
    """
    return number_listing(listing, sort_by, "row_pos", dimensions)


def _check_page(page: int, per_page: int) -> None:
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if per_page < 1:
        raise ValueError(f"per_page must be at least 1, got {per_page}")


def first_by_column(listing: DataFrame, column: str, count: int) -> DataFrame:
    """The rows that can be among the first ``count`` by ``column``, nulls first: all rows up
    to the value at that place, ties included."""
    values = listing.select(column).orderBy(F.col(column).asc_nulls_first()).limit(count)
    last = values.agg(F.max(column)).first()[0]
    first = F.col(column).isNull()
    return listing.where(first if last is None else first | (F.col(column) <= F.lit(last)))


def explore_page(listing: DataFrame, sort_by: str | None = DEFAULT_SORT, page: int = 1,
                 per_page: int = PER_PAGE) -> DataFrame:
    """One page of the sorted listing; a page past the end is empty.

    Only rows up to the sort value at the page's end are sorted. To turn many or distant
    pages, store the listing once (:func:`explore_export`) and read them with
    :func:`exported_page`.
    """
    _check_page(page, per_page)
    start = (page - 1) * per_page + 1
    column = SORT_COLUMNS.get(sort_by or "", SORT_COLUMNS[DEFAULT_SORT])
    listing = first_by_column(listing, column, page * per_page)
    rows = slice_in_order(listing, sort_order(sort_by), start, per_page, "row_pos")
    return rows.select("row_pos", *schemas.EXPLORE_COLUMNS)


def page_count(listing: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """total_records and total_pages = ceil(total_records / per_page)."""
    return listing.agg(F.count(F.lit(1)).alias("total_records")).select(
        "total_records",
        ((F.col("total_records") + F.lit(per_page - 1)) / F.lit(per_page))
        .cast("long").alias("total_pages"),
    )


def explore_request(listing: DataFrame, sort_by: str | None, page: int,
                    per_page: int = PER_PAGE) -> DataFrame:
    """One served request: the page rows plus the listing's record and page counts.

    Both figures come from the same DataFrame, hence the same file listing of
    the tables. The count is a single scalar job; its two numbers are attached
    as literals to the (at most ``per_page``) page rows.
    """
    _check_page(page, per_page)
    total = listing.count()
    pages = (total + per_page - 1) // per_page
    rows = explore_page(listing, sort_by, page, per_page)
    return rows.select(
        "*",
        F.lit(total).cast("long").alias("total_records"),
        F.lit(pages).cast("long").alias("total_pages"),
    )


def explore_export(listing: DataFrame, out_path: str, sort_by: str | None = DEFAULT_SORT,
                   per_page: int = PER_PAGE, dimensions: Sequence[DataFrame] = ()) -> str:
    """Write the whole sorted listing, each row tagged with its page, in one pass.

    Output is Parquet at ``out_path``, range-partitioned in listing order.
    For ``dimensions`` see :func:`number_listing`. Returns ``out_path``.
    """
    numbered = number_listing(listing, sort_by, "_pos", dimensions)
    tagged = numbered.select(
        (F.floor((F.col("_pos") - 1) / per_page) + 1).cast("long").alias("page_num"),
        (((F.col("_pos") - 1) % per_page) + 1).cast("int").alias("row_in_page"),
        *schemas.EXPLORE_COLUMNS,
    )
    tagged.write.mode("errorifexists").parquet(out_path)
    return out_path


def exported_page(exported: DataFrame, page: int, per_page: int = PER_PAGE) -> DataFrame:
    """One page of a listing that :func:`explore_export` stored with the same ``per_page``.

    Nothing is sorted: the page number is a stored column, and as the files lie in listing
    order, their statistics leave only those with the page to be read.
    """
    _check_page(page, per_page)
    position = (F.lit(page - 1) * per_page + F.col("row_in_page")).cast("long")
    return exported.where(F.col("page_num") == page).select(
        position.alias("row_pos"), *schemas.EXPLORE_COLUMNS)


def orphan_lines(lines: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Per missing key, the fact rows naming a household or product not stored.

    Lines are first summed per key (map-side partial aggregation), so only one
    row per key and map task is shuffled, and the anti join sees one row per key.
    """
    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = (
            lines.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("spend").cast("decimal(22,2)").alias("spend"))
        )
        return per_key.join(dim.select(key), key, "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).alias("key"), "lines", "spend"
        )

    return missing("household", "hshd_num", households).unionByName(
        missing("product", "product_num", products)
    )
