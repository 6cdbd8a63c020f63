"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and licence notices.

The first scan counts line hashes per site, and the second filters each page against its site's boilerplate list.
That list has at most (mean lines per page / max_ratio) entries, regardless of how many pages the site has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.errors import SettingsError
from plinth.functions.sql import Sql, let, lit, project, struct, aggregate_by
from plinth.llm.frames import (
    bisect_left_expr,
    join_lookup,
    expand_struct,
    working_tables,
)
from plinth.sources.scratch import materialize_for_join

MAX_RATIO = 0.02
MIN_PAGES = 3

# Repeated lines count as an article, not a template, if they total this many characters and make up most of the page.
MIN_ARTICLE_CHARS = 500

_LINES_EXPR = r"split(text, '\n')"
_LINE_HASH_EXPR = r"if(btrim(line, ' \t\r') = '', NULL, xxhash64(btrim(line, ' \t\r')))"
_REMOVED_CHARS_EXPR = r"length(text) - length(array_join(own, '\n'))"


def extract_host(url: Sql) -> Sql:
    """Return SQL for a URL's lowercase host without a leading www, or null if the URL has no host."""
    return rf"regexp_replace(lower(try_parse_url({url}, 'HOST')), '^www\\.', '')"


def find_site_boilerplate(
    docs: DataFrame,
    host: Sql = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return one (site, line_hashes, uses) row for each site that has boilerplate lines.

    Hashes are sorted ascending. For each hash, `uses` holds the page count (`pages`) and lowest doc_id (`first_id`).
    """
    if not 0 < max_ratio <= 1:
        raise SettingsError("max_ratio must be above 0 and at most 1")
    page_lines = project(
        docs.filter("text IS NOT NULL"),
        "doc_id",
        site=host,
        page="xxhash64(text)",
        # Append a null hash to every page, so that its count gives the site's total page count.
        line_hash=f"explode(array_distinct(array_append(transform({_LINES_EXPR}, line -> {_LINE_HASH_EXPR}), NULL)))",
    )
    with working_tables(docs.sparkSession) as store:
        counts = aggregate_by(
            page_lines,
            ["site", "line_hash"],
            pages="count(DISTINCT page)",
            first_id="min(doc_id)",
        )
        counts = store(counts.filter(f"pages >= {lit(min_pages)}"))
        site_totals = materialize_for_join(
            counts.filter("line_hash IS NULL").select("site", "pages")
        )
        line_counts, total_col = join_lookup(
            counts.filter("line_hash IS NOT NULL"), "site", site_totals
        )
        frequent_lines = line_counts.filter(
            f"pages / {total_col}.pages > {lit(float(max_ratio))}"
        )
        by_site = aggregate_by(
            frequent_lines,
            ["site"],
            uses="sort_array(collect_list(struct(line_hash, pages, first_id)))",
        )
        return materialize_for_join(
            project(by_site, "site", line_hashes="uses.line_hash", uses="uses")
        )


def drop_boilerplate(
    docs: DataFrame,
    host: Sql = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    with_counts: bool = True,
    min_article_chars: int = MIN_ARTICLE_CHARS,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of a site's pages and on at least `min_pages`.

    `host` identifies the site, as a column or an expression such as `extract_host("url")`; nulls form one site.
    Lines are trimmed before comparison, and blank lines are always kept. Exact duplicates of a page, including
    duplicate rows, count as one page, so a frequently copied article is not mistaken for a template.

    Near-duplicates are counted separately, but their article is preserved. If a page would lose most of its
    characters, and at least `min_article_chars`, it keeps the lines for which it has the lowest doc_id, except those
    on more than twice as many pages as the longest such line. One copy thus stays intact, without the site's menus.

    Every row is returned, with `n_lines` and `n_lines_removed` if `with_counts` is set. Texts are never truncated.
    A null text is not counted as a page, has zero lines and stays null. A page that is all boilerplate gets an
    empty text. Empty input gives empty output.
    """
    pages, site_col = join_lookup(
        docs, host, find_site_boilerplate(docs, host, max_ratio, min_pages)
    )
    is_boilerplate = let(
        f"get(listed, {bisect_left_expr('listed', 'sought')}) = sought",
        sought=_LINE_HASH_EXPR,
    )
    is_article = let(
        f"lost >= greatest({lit(min_article_chars)}, length(text) / 2)",
        lost=_REMOVED_CHARS_EXPR,
    )
    count_exprs = {
        "n_lines": "coalesce(array_size(lines), 0)",
        "n_lines_removed": "coalesce(array_size(lines) - array_size(kept), 0)",
    }
    cleaned_expr = let(
        struct(text=r"array_join(kept, '\n')", **(count_exprs if with_counts else {})),
        listed=f"{site_col}.line_hashes",
        lines=_LINES_EXPR,
        own=f"if(listed IS NULL, lines, filter(lines, line -> {is_boilerplate} IS NOT TRUE))",
        kept=f"if(size(own) < size(lines) AND {is_article}, {_filter_lines_keeping_article(f'{site_col}.uses')}, own)",
    )
    return expand_struct(pages, F.expr(cleaned_expr)).drop(site_col)


def _filter_lines_keeping_article(line_stats: Sql) -> Sql:
    """Return SQL that keeps the `lines` not in `listed`, plus those of an article whose first copy is this page."""
    stats_lookup = let(
        "if(found.line_hash = sought, found, NULL)",
        sought=_LINE_HASH_EXPR,
        found=f"get({line_stats}, {bisect_left_expr('listed', 'sought')})",
    )
    first_occurrences = (
        "filter(judged, each -> each.use IS NOT NULL AND each.use.first_id <=> doc_id)"
    )
    keep_condition = "each.use IS NULL OR each.use.first_id <=> doc_id AND each.use.pages <= 2 * longest.pages"
    return let(
        f"filter(judged, each -> {keep_condition}).line",
        judged=f"transform(lines, line -> {struct(line='line', use=stats_lookup)})",
        longest=f"array_max(transform({first_occurrences}, each -> {struct(chars='length(each.line)', pages='each.use.pages')}))",
    )
