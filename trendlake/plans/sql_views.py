"""Reference SQL (DuckDB dialect) for the shared layers, used to check the jobs.

Each view is a CTE over the landed tables registered under their own names.
:func:`with_views` prefixes a query with the views it needs, in dependency order.
"""

from __future__ import annotations


def strict_long_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def calendar_date_sql(x: str) -> str:
    head = f"substr({x}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({head} AS DATE) END)"


SNAPSHOT_DATE_SQL = "CAST(year || '-' || month || '-' || day AS DATE)"

VIEWS: dict[str, tuple[list[str], str]] = {
    "cur_rows": ([], """
        SELECT * EXCLUDE (lr) FROM (
          SELECT *, dense_rank() OVER (PARTITION BY region, year, month, day
                                      ORDER BY fetched_at DESC, run_id DESC) AS lr
          FROM chart_entries)
        WHERE lr = 1
        QUALIFY row_number() OVER (PARTITION BY region, year, month, day, run_id, position ORDER BY id) = 1"""),
    "clean_videos": (["cur_rows"], """
        SELECT id, snippet.publishedAt AS snippet_published_at, snippet.channelId AS snippet_channel_id,
               snippet.title AS snippet_title, snippet.description AS snippet_description,
               snippet.categoryId AS snippet_category_id, snippet.defaultLanguage AS snippet_default_language,
               statistics.viewCount AS statistics_view_count, statistics.likeCount AS statistics_like_count,
               statistics.commentCount AS statistics_comment_count, region, year, month, day
        FROM cur_rows"""),
    "cur_env": ([], """
        SELECT * FROM category_lists
        QUALIFY row_number() OVER (PARTITION BY region, year, month, day ORDER BY fetched_at DESC, run_id DESC) = 1"""),
    "clean_categories": (["cur_env"], """
        SELECT it.kind AS kind, it.etag AS etag, it.id AS id, it.snippet.title AS snippet_title,
               it.snippet.assignable AS snippet_assignable, it.snippet.channelId AS snippet_channel_id,
               region, year, month, day
        FROM (SELECT region, year, month, day, unnest(items) AS it FROM cur_env)"""),
    "serving_all": (["clean_videos", "clean_categories"], f"""
        SELECT v.id, strftime({calendar_date_sql('v.snippet_published_at')}, '%Y-%m-%d') AS publishedat,
               v.snippet_channel_id AS channelid, v.snippet_title AS title, v.snippet_description AS description,
               v.snippet_default_language AS defaultlanguage,
               {strict_long_sql('v.statistics_view_count')} AS viewcount,
               {strict_long_sql('v.statistics_like_count')} AS likecount,
               {strict_long_sql('v.statistics_comment_count')} AS commentcount,
               v.region, v.year, v.month, v.day, c.id AS category_id, c.snippet_title AS category_title,
               c.snippet_assignable AS assignable
        FROM clean_videos v JOIN clean_categories c
          ON v.snippet_category_id = c.id AND v.region = c.region AND v.year = c.year
         AND v.month = c.month AND v.day = c.day"""),
    "serving": (["serving_all"], "SELECT * EXCLUDE (assignable) FROM serving_all"),
    "items": (["cur_rows"], f"""
        SELECT region, year, month, day, id, min(position) AS position, CAST(count(*) AS INTEGER) AS appearances,
               first({strict_long_sql('statistics.viewCount')} ORDER BY position) AS views,
               first(snippet.channelId ORDER BY position) AS channel_id,
               first(snippet.title ORDER BY position) AS title,
               {SNAPSHOT_DATE_SQL} AS date
        FROM cur_rows GROUP BY region, year, month, day, id"""),
    "ranked_items": (["items"], """
        SELECT *, CAST(row_number() OVER (PARTITION BY region, year, month, day ORDER BY position, id) AS INTEGER) AS rank
        FROM items"""),
}


def with_views(*names: str) -> str:
    """``WITH`` clause defining ``names`` and every view they depend on."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in VIEWS[name][0]:
            visit(dep)
        order.append(name)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS ({VIEWS[n][1]})" for n in order) + "\n"
