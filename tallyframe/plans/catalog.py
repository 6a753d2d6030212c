"""Content catalog of projects and posts: typed load, key listings,
lookups by slug, unnesting, ordering and page-ready formatting.

A request for a slug is matched exactly (case and white space matter) and
resolves to the first entry in catalog order, the lowest ``entry_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import long_us_date, short_us_date, strict_iso_date
from tallyframe.functions.predicates import present_text
from tallyframe.operators.ordered import ordered_position
from tallyframe.operators.picking import pick_one
from tallyframe.sources.sinks import publish
from tallyframe.sources.tables import check_part_files, read_table

# Title suffixes of detail pages: case studies (projects) and blog posts.
PROJECT_SUFFIX = " | Caso de estudio"
POST_SUFFIX = " | Blog"
# Seconds of reveal delay added per listing position.
DELAY_STEP = 0.05


def load_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_entries")


def ingest_site_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw catalog under its declared nested schema (any part file
    with a different schema fails) and publish it unchanged as the catalog table."""
    check_part_files(spark, base_dir, "site_entries")
    return publish(load_entries(spark, base_dir), "site_entries")


def entry_keys_of(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", "slug")


def entry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry's slug as stored, repeats and nulls included."""
    return entry_keys_of(load_entries(spark, base_dir))


def entry_links_of(entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id", "title",
        F.col("links.code").alias("code_link"),
        F.col("links.demo").alias("demo_link"),
        F.size("tags").cast("int").alias("n_tags"))


def entry_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat card fields: title, both links and the number of tags."""
    return entry_links_of(load_entries(spark, base_dir))


def present_links_of(entries: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("code").alias("link_kind"), F.col("links.code").alias("url")),
        F.struct(F.lit("demo").alias("link_kind"), F.col("links.demo").alias("url")))
    return (entries.where(F.col("links").isNotNull())
            .select("entry_id", F.inline(pairs))
            .where(present_text(F.col("url"))))


def present_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per link that is present (not null and not empty)."""
    return present_links_of(load_entries(spark, base_dir))


def first_per_slug(entries: DataFrame) -> DataFrame:
    """Per exact non-null slug, the lowest entry_id entry and the count."""
    return pick_one(entries.where(F.col("slug").isNotNull()), ["slug"], ["entry_id"],
                    carry=["entry_id", "kind", "title", "summary"],
                    extra_aggs=[F.count(F.lit(1)).alias("n_same")])


def entry_by_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail lookup: the first entry with exactly each slug."""
    return first_per_slug(load_entries(spark, base_dir))


def slug_requests(entries: DataFrame) -> DataFrame:
    """Requested slugs: lower-cased stored slugs, once each."""
    return (entries.where(F.col("slug").isNotNull())
            .select(F.lower("slug").alias("request")).distinct())


def entry_metadata_of(entries: DataFrame, requests: DataFrame,
                      post_suffix: str = POST_SUFFIX) -> DataFrame:
    first = first_per_slug(entries).select(
        F.col("slug").alias("request"), "entry_id", "kind", "title", "summary")
    suffix = (F.when(F.col("kind") == "project", F.lit(PROJECT_SUFFIX))
              .when(F.col("kind") == "post", F.lit(post_suffix))
              .otherwise(F.lit("")))
    return (requests.join(first, "request", "left")
            .select("request", "entry_id",
                    F.concat(F.col("title"), suffix).alias("meta_title"),
                    F.col("summary").alias("description")))


def entry_metadata(spark: SparkSession, base_dir: str, post_suffix: str = POST_SUFFIX) -> DataFrame:
    """Page title and description per request; unmatched requests keep a row of nulls."""
    entries = load_entries(spark, base_dir)
    return entry_metadata_of(entries, slug_requests(entries), post_suffix)


def missing_slugs_of(entries: DataFrame, requests: DataFrame) -> DataFrame:
    targets = entries.where(F.col("slug").isNotNull()).select(F.col("slug").alias("request"))
    return requests.join(targets, "request", "left_anti")


def missing_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests no entry answers: the not-found cases."""
    entries = load_entries(spark, base_dir)
    return missing_slugs_of(entries, slug_requests(entries))


def resolve_slugs_of(entries: DataFrame, requests: DataFrame) -> DataFrame:
    targets = entries.where(F.col("slug").isNotNull()).select(F.col("slug").alias("request"))
    return requests.join(targets, "request", "left_semi")


def resolve_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that resolve to at least one entry."""
    entries = load_entries(spark, base_dir)
    return resolve_slugs_of(entries, slug_requests(entries))


def card_details_of(entries: DataFrame) -> DataFrame:
    cards = (entries.where((F.col("kind") == "project") & F.col("slug").isNotNull())
             .select(F.col("entry_id").alias("card_id"), "slug",
                     F.col("title").alias("card_title")))
    details = pick_one(entries.where(F.col("kind") == "post").where(F.col("slug").isNotNull()),
                       ["slug"], ["entry_id"], carry=["entry_id", "title"])
    details = details.select("slug", F.col("entry_id").alias("detail_id"),
                             F.col("title").alias("detail_title"))
    return cards.join(details, "slug").select("card_id", "slug", "card_title",
                                              "detail_id", "detail_title")


def card_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each project card joined to the first post with the same exact slug."""
    return card_details_of(load_entries(spark, base_dir))


def entry_body_lines_of(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", F.posexplode("body").alias("pos", "line"))


def entry_body_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per body paragraph, in order."""
    return entry_body_lines_of(load_entries(spark, base_dir))


def entry_tags_of(entries: DataFrame) -> DataFrame:
    return entries.select("entry_id", F.posexplode_outer("tags").alias("pos", "tag"))


def entry_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag; an entry without tags keeps one row of nulls."""
    return entry_tags_of(load_entries(spark, base_dir))


def with_pub_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("pub_date", strict_iso_date(F.col("published")))


def ranked_posts(entries: DataFrame) -> DataFrame:
    """Posts with pub_date, 0-based position (newest first, undated last,
    then entry_id) and reveal delay."""
    posts = with_pub_date(entries.where(F.col("kind") == "post"))
    keys = [F.col("pub_date").isNull(),
            -F.coalesce(F.unix_date("pub_date"), F.lit(0)),
            F.col("entry_id")]
    out = ordered_position(posts, keys)
    return out.withColumn("delay", F.col("position") * F.lit(DELAY_STEP))


def recent_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts newest first with position and reveal delay."""
    return ranked_posts(load_entries(spark, base_dir)).select(
        "entry_id", "pub_date", "position", "delay")


def entry_paths_of(entries: DataFrame) -> DataFrame:
    prefix = (F.when(F.col("kind") == "project", F.lit("/work/"))
              .when(F.col("kind") == "post", F.lit("/blog/")))
    return entries.select("entry_id",
                          F.concat(prefix, F.col("slug")).alias("path"),
                          F.concat(F.lit("#"), F.col("kind")).alias("anchor"))


def entry_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page path by kind and the kind's anchor; a null slug gives a null path."""
    return entry_paths_of(load_entries(spark, base_dir))


def entry_dates_of(entries: DataFrame) -> DataFrame:
    dated = with_pub_date(entries)
    return dated.select("entry_id", "pub_date",
                        short_us_date(F.col("pub_date")).alias("short_date"),
                        long_us_date(F.col("pub_date")).alias("long_date"),
                        F.year("pub_date").alias("pub_year"))


def entry_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short and long US English dates and year; invalid dates give nulls."""
    return entry_dates_of(load_entries(spark, base_dir))


def blog_listing_of(entries: DataFrame) -> DataFrame:
    return ranked_posts(entries).select(
        "position", "entry_id", "title",
        F.concat(F.lit("/blog/"), F.col("slug")).alias("href"),
        short_us_date(F.col("pub_date")).alias("short_date"),
        "summary", "delay")


def blog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blog listing table, written and read back."""
    return publish(blog_listing_of(load_entries(spark, base_dir)), "blog_listing")


def detail_pages_of(entries: DataFrame, post_suffix: str = POST_SUFFIX) -> DataFrame:
    posts = entries.where((F.col("kind") == "post") & F.col("slug").isNotNull())
    first = pick_one(posts, ["slug"], ["entry_id"],
                     carry=["entry_id", "title", "published", "body"])
    return first.select(
        "slug", "entry_id", "title",
        F.concat(F.col("title"), F.lit(post_suffix)).alias("meta_title"),
        long_us_date(strict_iso_date(F.col("published"))).alias("long_date"),
        F.col("body").alias("paragraphs"))


def detail_pages(spark: SparkSession, base_dir: str, post_suffix: str = POST_SUFFIX) -> DataFrame:
    """One precomputed page record per post slug, written and read back."""
    return publish(detail_pages_of(load_entries(spark, base_dir), post_suffix), "detail_pages")


ENTRY_KEYS_SQL = "SELECT entry_id, slug FROM site_entries"

ENTRY_LINKS_SQL = """
SELECT entry_id, title, links.code AS code_link, links.demo AS demo_link,
       CAST(len(tags) AS INTEGER) AS n_tags
FROM site_entries
"""

PRESENT_LINKS_SQL = """
SELECT entry_id, 'code' AS link_kind, links.code AS url FROM site_entries
WHERE links IS NOT NULL AND links.code IS NOT NULL AND links.code <> ''
UNION ALL
SELECT entry_id, 'demo' AS link_kind, links.demo AS url FROM site_entries
WHERE links IS NOT NULL AND links.demo IS NOT NULL AND links.demo <> ''
"""

ENTRY_BY_SLUG_SQL = """
SELECT slug, arg_min(entry_id, entry_id) AS entry_id, arg_min(kind, entry_id) AS kind,
       arg_min(title, entry_id) AS title, arg_min(summary, entry_id) AS summary,
       count(*) AS n_same
FROM site_entries WHERE slug IS NOT NULL GROUP BY slug
"""

_REQUESTS_SQL = "SELECT DISTINCT lower(slug) AS request FROM site_entries WHERE slug IS NOT NULL"

ENTRY_METADATA_SQL = f"""
WITH req AS ({_REQUESTS_SQL}),
first AS (
  SELECT slug, min(entry_id) AS entry_id FROM site_entries WHERE slug IS NOT NULL GROUP BY slug)
SELECT r.request, e.entry_id,
       e.title || CASE e.kind WHEN 'project' THEN '{PROJECT_SUFFIX}'
                              WHEN 'post' THEN '{POST_SUFFIX}' ELSE '' END AS meta_title,
       e.summary AS description
FROM req r LEFT JOIN first f ON f.slug = r.request
LEFT JOIN site_entries e ON e.entry_id = f.entry_id
"""

MISSING_SLUGS_SQL = f"""
SELECT request FROM ({_REQUESTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM site_entries e WHERE e.slug = r.request)
"""

RESOLVE_SLUGS_SQL = f"""
SELECT request FROM ({_REQUESTS_SQL}) r
WHERE EXISTS (SELECT 1 FROM site_entries e WHERE e.slug = r.request)
"""

CARD_DETAILS_SQL = """
WITH d AS (
  SELECT slug, min(entry_id) AS detail_id FROM site_entries
  WHERE kind = 'post' AND slug IS NOT NULL GROUP BY slug)
SELECT c.entry_id AS card_id, c.slug, c.title AS card_title, d.detail_id, p.title AS detail_title
FROM site_entries c JOIN d ON d.slug = c.slug JOIN site_entries p ON p.entry_id = d.detail_id
WHERE c.kind = 'project'
"""

ENTRY_BODY_LINES_SQL = """
SELECT entry_id, CAST(generate_subscripts(body, 1) - 1 AS INTEGER) AS pos, unnest(body) AS line
FROM site_entries
"""

ENTRY_TAGS_SQL = """
SELECT entry_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
FROM site_entries WHERE len(tags) > 0
UNION ALL
SELECT entry_id, NULL::INTEGER AS pos, NULL::VARCHAR AS tag FROM site_entries WHERE len(tags) = 0
"""

_PUB_DATE_SQL = ("CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                 "THEN try_strptime(published, '%Y-%m-%d')::DATE END")

RECENT_POSTS_SQL = f"""
WITH p AS (SELECT entry_id, {_PUB_DATE_SQL} AS pub_date FROM site_entries WHERE kind = 'post')
SELECT entry_id, pub_date,
       row_number() OVER (ORDER BY pub_date DESC NULLS LAST, entry_id) - 1 AS position,
       (row_number() OVER (ORDER BY pub_date DESC NULLS LAST, entry_id) - 1) * {DELAY_STEP} AS delay
FROM p
"""

ENTRY_PATHS_SQL = """
SELECT entry_id,
       CASE kind WHEN 'project' THEN '/work/' WHEN 'post' THEN '/blog/' END || slug AS path,
       '#' || kind AS anchor
FROM site_entries
"""

ENTRY_DATES_SQL = f"""
WITH d AS (SELECT entry_id, {_PUB_DATE_SQL} AS pub_date FROM site_entries)
SELECT entry_id, pub_date, strftime(pub_date, '%b %-d, %Y') AS short_date,
       strftime(pub_date, '%B %-d, %Y') AS long_date, CAST(year(pub_date) AS INTEGER) AS pub_year
FROM d
"""

BLOG_LISTING_SQL = f"""
WITH p AS (
  SELECT entry_id, title, slug, summary, {_PUB_DATE_SQL} AS pub_date
  FROM site_entries WHERE kind = 'post'),
r AS (SELECT *, row_number() OVER (ORDER BY pub_date DESC NULLS LAST, entry_id) - 1 AS position FROM p)
SELECT position, entry_id, title, '/blog/' || slug AS href,
       strftime(pub_date, '%b %-d, %Y') AS short_date, summary, position * {DELAY_STEP} AS delay
FROM r
"""

DETAIL_PAGES_SQL = f"""
WITH f AS (
  SELECT slug, min(entry_id) AS entry_id FROM site_entries
  WHERE kind = 'post' AND slug IS NOT NULL GROUP BY slug)
SELECT f.slug, e.entry_id, e.title, e.title || '{POST_SUFFIX}' AS meta_title,
       strftime({_PUB_DATE_SQL.replace('published', 'e.published')}, '%B %-d, %Y') AS long_date,
       e.body AS paragraphs
FROM f JOIN site_entries e ON e.entry_id = f.entry_id
"""
