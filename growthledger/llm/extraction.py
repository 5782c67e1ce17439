"""Extract the main text of web pages using wrappers induced from pages on the same host."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    left,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from growthledger.llm.dom import parse
from growthledger.llm.rows import chunk_by_size, map_rows, sanitize_text
from growthledger.llm.urls import extract_host
from growthledger.llm.wrapper import Wrapper

# Maximum number of hosts, and of layouts, to split across tasks (largest first). This bounds the broadcast size.
# Any remaining one holds less than 1 / SPREAD_HOSTS of the pages and is streamed through a single task.
SPREAD_HOSTS = 100_000

# Minimum number of pages aligned together per group, and per layout within it, regardless of page length.
_MIN_PAGES = 8

# Limits salting so that each group a layout is split into gets roughly this many of its pages or more.
_PAGES_PER_LAYOUT = 32

# Match the start tag of a layout container; the second pattern also includes its first class, up to any digit.
_CONTAINER_PATTERN = r"(?i)<(?:address|article|aside|center|div|footer|form|header|main|nav|section|table)\b"
_CONTAINER_WITH_CLASS_PATTERN = (
    _CONTAINER_PATTERN + r"""(?:[^<>]*?\sclass\s*=\s*["']?[a-z_-]*)?"""
)


def extract_main_text(
    pages: DataFrame,
    markup_hints: bool = True,
    pages_per_wrapper: int = 256,
    chars_per_wrapper: int = 4_000_000,
) -> DataFrame:
    """Return each row's `page_id`, `url` and the article `text` extracted from its full `html`, one line per block.

    Each page contributes to the wrapper used to extract it. Large hosts are partitioned by tag structure
    into groups of about `pages_per_wrapper`, so pages with a rare layout land in the same group.
    A task aligns about `chars_per_wrapper` characters of a group at a time, or a few very long pages.
    See `Wrapper` for `markup_hints`, which are the only signal when a host has a single page.

    Null or empty HTML yields empty text. Pages without a host do not share a wrapper. Duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input yields empty output.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("html"),
        extract_host(sanitize_text("url")).alias("host"),
    ).withColumn("site", xxhash64("host"))
    group_counts = pages_with_host.groupBy("site").agg(
        ceil(count("*") / pages_per_wrapper).alias("groups")
    )
    large_hosts = (
        group_counts.filter("groups > 1")
        .orderBy(desc("groups"), "site")
        .limit(SPREAD_HOSTS)
    )
    with_layout = pages_with_host.join(
        broadcast(large_hosts), "site", "left"
    ).withColumn("layout", when(col("groups") > 1, _layout_fingerprint(col("html"))))
    layouts = (
        with_layout.filter("groups > 1")
        .groupBy("site", "layout")
        .agg(expr(f"count(*) DIV {_PAGES_PER_LAYOUT} salts"))
    )
    common_layouts = (
        layouts.filter("salts > 1")
        .orderBy(desc("salts"), "site", "layout")
        .limit(SPREAD_HOSTS)
    )
    row_hash = xxhash64("page_id", "url", "html")
    salt = pmod(row_hash, least(coalesce("salts", lit(1)), "groups"))
    group = when(col("host") == "", row_hash).otherwise(
        pmod(col("layout") + salt, col("groups"))
    )
    sorted_pages = (
        with_layout.join(broadcast(common_layouts), ["site", "layout"], "left")
        .select(
            xxhash64("site", group).alias("group"),
            "layout",
            "page_id",
            "url",
            "html",
            row_hash.alias("lot"),
        )
        .repartition("group")
        .sortWithinPartitions("group", "layout", "lot")
        .drop("lot")
    )
    extract = partial(_extract_partition, markup_hints, chars_per_wrapper)
    return map_rows(sorted_pages, extract, "page_id long, url string, text string")


def _layout_fingerprint(html: Column) -> Column:
    """Hash a page's distinct container types and the number of containers before its first heading or paragraph.

    Neither depends on the article's length or on the number of comments after it.
    """
    containers = regexp_extract_all(html, lit(_CONTAINER_WITH_CLASS_PATTERN), 0)
    types = transform(
        containers, lambda tag: regexp_replace(tag, r"(?s)^(<\w+).*=", "$1")
    )
    prefix = left(html, regexp_instr(html, lit(r"(?i)<(?:h[1-6]|p)\b")))
    return F.hash(
        sort_array(array_distinct(types)),
        size(regexp_extract_all(prefix, lit(_CONTAINER_PATTERN), 0)),
    )


def _extract_partition(
    markup_hints: bool, chars_per_wrapper: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0)):
        for chunk in _chunk_by_layout(group, chars_per_wrapper):
            trees = [parse(html) for *_, html in chunk]
            wrapper = Wrapper(trees, markup_hints)
            for (*_, page_id, url, _), tree in zip(chunk, trees, strict=True):
                yield page_id, url, "\n".join(wrapper.content_of(tree))


def _chunk_by_layout(
    group: Iterable[tuple], target_chars: int
) -> Iterator[list[tuple]]:
    """Split a group into chunks of about `target_chars`, keeping enough pages of each layout together to align them."""
    layouts = (rows for _, rows in groupby(group, itemgetter(1)))
    batches = chain.from_iterable(
        _merge_small_chunks([row] for row in rows) for rows in layouts
    )
    chunks = chunk_by_size(
        batches, lambda batch: sum(len(html) + 100 for *_, html in batch), target_chars
    )
    return _merge_small_chunks(map(chain.from_iterable, chunks))


def _merge_small_chunks(chunks: Iterable[Iterable[tuple]]) -> Iterator[list[tuple]]:
    """Merge consecutive chunks into lists of at least `_MIN_PAGES` rows, appending any remainder to the last list."""
    completed, buffer = [], []
    for chunk in chunks:
        buffer.extend(chunk)
        if len(buffer) >= _MIN_PAGES:
            if completed:
                yield completed
            completed, buffer = buffer, []
    yield completed + buffer
