"""Main-text extraction by wrapper induction over the pages of each host."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.llm.floods import SkewedKeys
from trailkeeper.llm.page_tree import parse_page
from trailkeeper.llm.runtime import distribute_package
from trailkeeper.llm.wrapper import extract_articles
from trailkeeper.workspace import stage

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_main_text(pages: DataFrame, pages_per_group: int = 64) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from the full `html` of each row of `pages`.

    Each host's pages are hash-partitioned into groups of about `pages_per_group`, so a large host is spread over
    many tasks while every page still contributes to induction. Each group's DOM trees are aligned into one wrapper.
    Slots with constant text are boilerplate; the article comes from the variable slots in the container with the
    most variable text. Elements marked up as menus, ads, comments and similar are also removed, which is the only
    signal for a page that has no host or is alone in its group. Text blocks are joined with newlines.

    Null, empty or textless HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    Duplicate rows each produce an output row but count once during induction, and heavily duplicated rows are
    salted across their host's groups. Null IDs and URLs pass through, other columns are ignored, and empty input
    yields empty output.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.ifnull(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.ifnull(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
    )
    group_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_group).alias("groups")
    )
    pages_with_group = (
        SkewedKeys(pages_with_host, ["page_id", "url"], pages_per_group)
        .salted("salt")
        .join(stage(group_counts.filter("groups > 1")), "host", "left")
        .withColumn("draw", F.xxhash64("page_id", "url", "html", "salt"))
        .withColumn("group", F.pmod("draw", F.ifnull("groups", F.lit(1))))
    )
    distribute_package(pages.sparkSession)
    return pages_with_group.groupBy("host", "group").applyInArrow(
        _extract_group, "page_id bigint, url string, text string"
    )


def _extract_group(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by("draw")
    trees = [parse_page(html) for html in pages["html"].to_pylist()]
    sites = [trees] if pages["host"][0].as_py() else [[tree] for tree in trees]
    texts = [text for site in sites for text in extract_articles(site)]
    return pages.select(["page_id", "url"]).append_column("text", [texts])
