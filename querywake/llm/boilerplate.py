"""Remove lines that a site repeats on many of its pages, such as menus, footers and notices. Uses no Python UDFs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.operators.generic.joins import lookup_join

_PAGE_KEY = ["page_id", "page_version"]
_LINE_KEY = ["site", "line_hash"]
_WHITESPACE = " \t\v\f\r"


def boilerplate_report(
    docs: DataFrame,
    site_col: str = "source",
    max_share: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` after :func:`remove_boilerplate`, original ``n_lines`` and ``n_removed``."""
    cleaned = _strip_boilerplate_lines(
        docs.select(*dict.fromkeys(["doc_id", "text", site_col])),
        site_col,
        max_share,
        min_pages,
    )
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    max_share: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove each site's boilerplate lines from ``text``, preserving all rows and columns of ``docs``.

    A line is boilerplate if it appears on more than ``max_share`` of the site's pages and on at least ``min_pages``
    pages, which protects small sites. It is then removed from all of them. Lines are split on line feeds and compared
    by a 64-bit hash after trimming whitespace. Blank lines are kept.

    Every row counts as a page, including duplicates and rows with a null id. A null text stays null but counts towards
    its site's pages. Rows with a null ``site_col`` are treated as one site. An all-boilerplate text becomes empty.
    """
    cleaned = _strip_boilerplate_lines(docs, site_col, max_share, min_pages)
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _strip_boilerplate_lines(
    docs: DataFrame, site_col: str, max_share: float, min_pages: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its cleaned ``text``, ``n_lines`` and ``n_removed``.

    Only hashes and line numbers are shuffled by site and line. Texts are shuffled once, by page, so a large site does
    not cause skew.
    """
    threshold = Fraction(str(max_share))
    page_key_cols = [
        F.col("doc_id").alias("page_id"),
        F.xxhash64(F.isnull(site_col), site_col, "text").alias("page_version"),
    ]
    hashed = docs.select(
        *page_key_cols,
        F.col(site_col).alias("site"),
        F.transform(_split_lines("text"), _line_hash).alias("hashes")
    )

    pages_per_site = hashed.groupBy("site").agg(F.count("*").alias("site_pages"))
    pages_per_line = (
        hashed.select(
            "site",
            F.explode(F.array_distinct(F.array_compact("hashes"))).alias("line_hash"),
        )
        .groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    exceeds_threshold = F.col("pages").cast("decimal(20,0)") * threshold.denominator > (
        F.col("site_pages").cast("decimal(20,0)") * threshold.numerator
    )
    boilerplate = (
        lookup_join(pages_per_line, pages_per_site, "site")
        .filter(exceeds_threshold)
        .select(*_LINE_KEY)
    )

    lines = hashed.select(
        *_PAGE_KEY, "site", F.posexplode("hashes").alias("place", "line_hash")
    ).dropna(subset="line_hash")
    lines_to_remove = (
        lookup_join(lines, boilerplate, _LINE_KEY, "left_semi")
        .groupBy(*_PAGE_KEY)
        .agg(F.collect_set("place").alias("doomed"))
    )

    pages = lookup_join(
        docs.select(*page_key_cols, F.struct("*").alias("row")),
        lines_to_remove,
        _PAGE_KEY,
        "left",
    )
    pages = pages.withColumn("lines", _split_lines("row.text"))

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "doomed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once, even if a later filter inlines this expression.
    cleaned_text = F.transform(F.array("lines"), join_retained_lines)[0]
    return pages.select(
        "row",
        F.when(F.col("doomed").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("doomed")).cast("long").alias("n_removed"),
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))
