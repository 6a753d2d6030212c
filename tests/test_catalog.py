import pytest
from pyspark.sql import functions as F

from tallyframe.plans import catalog
from tests.oracle import assert_same, duck

CASES = [
    ("entry_keys", catalog.entry_keys, catalog.ENTRY_KEYS_SQL),
    ("entry_links", catalog.entry_links, catalog.ENTRY_LINKS_SQL),
    ("present_links", catalog.present_links, catalog.PRESENT_LINKS_SQL),
    ("entry_by_slug", catalog.entry_by_slug, catalog.ENTRY_BY_SLUG_SQL),
    ("entry_metadata", catalog.entry_metadata, catalog.ENTRY_METADATA_SQL),
    ("missing_slugs", catalog.missing_slugs, catalog.MISSING_SLUGS_SQL),
    ("resolve_slugs", catalog.resolve_slugs, catalog.RESOLVE_SLUGS_SQL),
    ("card_details", catalog.card_details, catalog.CARD_DETAILS_SQL),
    ("entry_body_lines", catalog.entry_body_lines, catalog.ENTRY_BODY_LINES_SQL),
    ("entry_tags", catalog.entry_tags, catalog.ENTRY_TAGS_SQL),
    ("recent_posts", catalog.recent_posts, catalog.RECENT_POSTS_SQL),
    ("entry_paths", catalog.entry_paths, catalog.ENTRY_PATHS_SQL),
    ("entry_dates", catalog.entry_dates, catalog.ENTRY_DATES_SQL),
    ("blog_listing", catalog.blog_listing, catalog.BLOG_LISTING_SQL),
    ("detail_pages", catalog.detail_pages, catalog.DETAIL_PAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_catalog_matches_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_catalog_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def _entries(spark, rows):
    schema = ("entry_id bigint, slug string, kind string, title string, summary string, "
              "published string, body array<string>, tags array<string>, "
              "links struct<code:string,demo:string>")
    return spark.createDataFrame(rows, schema)


def test_first_match_is_lowest_entry(spark):
    entries = _entries(spark, [
        (2, "a", "post", "t2", "s", None, [], [], None),
        (1, "A", "post", "t1", "s", None, [], [], None),
        (0, "a", "post", "t0", "s", None, [], [], None),
    ])
    got = {r.slug: r.entry_id for r in catalog.first_per_slug(entries).collect()}
    assert got == {"a": 0, "A": 1}


def test_presence_rules(spark):
    entries = _entries(spark, [
        (1, "x", "post", "t", "s", None, [], [], (None, "")),
        (2, "y", "post", "t", "s", None, [], [], (" ", "0")),
        (3, "z", "post", "t", "s", None, [], [], None),
    ])
    got = sorted((r.entry_id, r.link_kind, r.url) for r in catalog.present_links_of(entries).collect())
    assert got == [(2, "code", " "), (2, "demo", "0")]


def test_dates_and_tags(spark):
    entries = _entries(spark, [
        (1, "a", "post", "t", "s", "2025-12-10", ["p"], [], None),
        (2, "b", "post", "t", "s", "x", [], ["T", "t"], None),
        (3, "c", "post", "t", "s", "2024-02-30", [], [], None),
        (4, "d", "post", "t", "s", "12/10/2025", [], [], None),
    ])
    dates = {r.entry_id: (r.short_date, r.long_date) for r in catalog.entry_dates_of(entries).collect()}
    assert dates[1] == ("Dec 10, 2025", "December 10, 2025")
    assert dates[2] == dates[3] == dates[4] == (None, None)
    tags = sorted((r.entry_id, r.pos, r.tag) for r in catalog.entry_tags_of(entries).collect()
                  if r.entry_id == 1)
    assert tags == [(1, None, None)]


def test_positions_partition_independent(spark, sf_small):
    entries = catalog.load_entries(spark, sf_small)
    base = {r.entry_id: r.position for r in catalog.ranked_posts(entries).collect()}
    for n in (1, 7):
        again = {r.entry_id: r.position for r in catalog.ranked_posts(entries.repartition(n)).collect()}
        assert again == base
    assert sorted(base.values()) == list(range(len(base)))


def test_positions_across_buckets(spark, sf_small):
    from tallyframe.operators.ordered import ordered_position
    entries = catalog.load_entries(spark, sf_small)
    one = {r.entry_id: r.position for r in
           ordered_position(entries, [F.col("entry_id")], buckets=1).collect()}
    many = {r.entry_id: r.position for r in
            ordered_position(entries, [F.col("entry_id")], buckets=60).collect()}
    assert one == many


def test_table_with_another_schema_fails(spark, sf_tiny, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from tallyframe.sources.tables import SchemaMismatch, read_table
    entries = spark.read.parquet(f"{sf_tiny}/site_entries.parquet")
    for k, other in enumerate((entries.withColumn("extra", F.lit(1)), entries.drop("slug"),
                               entries.withColumn("entry_id", F.col("entry_id").cast("string")))):
        other.write.parquet(f"{tmp_path}/{k}/site_entries.parquet")
        with pytest.raises(SchemaMismatch):
            read_table(spark, f"{tmp_path}/{k}", "site_entries")
