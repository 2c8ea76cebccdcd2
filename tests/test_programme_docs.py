"""Programme documents built here: wrong types, extra and missing fields, escapes,
and bodies that are not documents."""

from __future__ import annotations

import datetime as dt

from almanac.sources import programme_docs

FETCHED = dt.datetime(2024, 4, 1, 12, 0)
# Made-up documents for the test.
BODIES = {
    1: '{"programme": {"pid": "p1", "title": "Caf\\u00e9", "aggregated_episode_count": 12, '
       '"first_broadcast_date": "2011-01-01T19:02:00Z", "links": [{"type": "link", "title": "A", "url": "u"}], '
       '"categories": [{"id": "C1", "key": "k", "title": "T", "has_topic_page": true, "broader": {}}], "extra": 1}}',
    2: '{"programme": {"pid": "p2", "aggregated_episode_count": "12", "links": [], "image": null, '
       '"first_broadcast_date": "2011-01-01T20:02:00+01:00"}}',
    3: '{"programme": {"pid": "p3", "aggregated_episode_count": 1.5}}',
    4: '{"programme": {"pid": "p4", "links": [{"type": "link"',
    5: "<html><body>not json</body></html>",
    6: '{"programme": null}',
    7: '{"programme": "text"}',
    8: '[{"programme": {}}]',
    9: '{"other": {}}',
    10: '{"programme": {"pid": "p10"}} and more',
    11: '{"programme": {"pid": "p11"}}, {"programme": {}}',
    12: '{"programme": "{x}"}',
    13: '{"programme": "{\\"pid\\": 1}"}',
    14: "{'programme': {}}",
    15: '{"programme": {"n": NaN}}',
    16: '{"programme": {"pid": "p16"}}]',
    17: None,
}


def _docs(spark):
    return spark.createDataFrame(
        [(i, f"p{i}", FETCHED, b) for i, b in BODIES.items()], "doc_id bigint, pid string, fetched_at timestamp_ntz, body string"
    )


def test_rejects_are_the_bodies_that_are_not_documents(spark):
    assert sorted(r.doc_id for r in programme_docs.document_rejects(_docs(spark)).collect()) == list(range(4, 18))


def test_flat_documents_keep_what_they_can(spark):
    got = {r.doc_id: r for r in programme_docs.flat_documents(_docs(spark)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].title == "Café" and got[1].episode_count == 12
    assert got[1].first_broadcast_at == dt.datetime(2011, 1, 1, 19, 2)
    assert (got[1].link_count, got[1].category_count) == (1, 1)
    assert got[2].episode_count is None and got[2].image_pid is None
    assert got[2].first_broadcast_at == dt.datetime(2011, 1, 1, 19, 2)
    assert (got[2].link_count, got[2].category_count) == (0, None)
    assert got[3].episode_count is None


def test_links_and_categories(spark):
    links = [tuple(r) for r in programme_docs.programme_links(_docs(spark)).collect()]
    assert links == [(1, 1, "link", "A", "u")]
    cats = [tuple(r) for r in programme_docs.programme_categories(_docs(spark)).collect()]
    assert cats == [(1, 1, "C1", "k", "T", True, None, None)]


def test_good_elements_survive_beside_bad_ones(spark):
    # A made-up document whose lists hold elements of the wrong type.
    body = '{"programme": {"links": [7, {"title": "A", "url": "u"}, null, {"title": "B", "url": {}}], "categories": ["x", {"id": "C1"}]}}'
    docs = spark.createDataFrame([(1, "p", FETCHED, body)], "doc_id bigint, pid string, fetched_at timestamp_ntz, body string")
    flat = programme_docs.flat_documents(docs).first()
    assert (flat.link_count, flat.category_count) == (4, 2)
    assert [(r.position, r.title) for r in programme_docs.programme_links(docs).collect()] == [(1, None), (2, "A"), (3, None), (4, "B")]
    assert [(r.position, r.category_id) for r in programme_docs.programme_categories(docs).collect()] == [(1, None), (2, "C1")]
