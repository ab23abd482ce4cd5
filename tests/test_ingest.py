"""Ingest rules on hand-written lines and against a plain-Python statement of the rules."""

from __future__ import annotations

import rules
from frames import lines_frame, tables

from tweetflow.operators import ingest
from tweetflow.sources.archive import read_lines, select_shards

# (line, valid basic, extended outcome) -- made-up tweets for the test.
CASES = [
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', True, "original"),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":4,"geo":null}', True, "original"),
    ('{"id":9007199254740993,"text":"","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', True, "original"),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","x":{"retweeted_status":1}}', True, "original"),
    ('{"id":1,"text":"RT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","retweeted_status":{"id":9,"user":{"id":8}}}', True, "retweet"),
    ('{"id":1,"text":"RT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","retweeted_status":{"id":"9","user":{"id":"8"}}}', True, "retweet"),
    ('{"id":1,"text":"RT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","retweeted_status":{"id":9}}', True, None),
    ('{"id":1,"text":"RT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","retweeted_status":null}', True, None),
    ('{"id":1,"text":"RT","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","retweeted_status":5}', True, None),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n"},"lang":"es","timestamp_ms":"4"}', True, None),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":"7"},"lang":"es","timestamp_ms":"4"}', True, "original"),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":null,"timestamp_ms":"4"}', False, None),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es"}', False, None),
    ('{"id":"x","text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', False, None),
    ('{"id":1.5,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', False, None),
    ('{"id":99999999999999999999,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', False, None),
    ('{"id":1,"text":12,"user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', False, None),
    ('{"id":1,"text":"12","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', True, "original"),
    ('{"id":1,"text":"hola","user":2,"lang":"es","timestamp_ms":"4"}', False, None),
    ('{"limit":{"track":5}}', False, None),
    ('{"id":1,"text":"ho', False, None),
    ('{"id":1,"text":"hola","user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4","user2":{"a', False, None),
    ("{'id':1,'text':'hola','user':{'id':2,'name':'n','followers_count':3},'lang':'es','timestamp_ms':'4'}", False, None),
    ('{"id":1,"text":NaN,"user":{"id":2,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"4"}', False, None),
    ("[1,2]", False, None),
    (" ", False, None),
    ("", False, None),
]


def test_hand_written_cases(spark):
    df = lines_frame(spark, [c[0] for c in CASES])
    parsed = {r.line_no: r for r in ingest.parse_lines(df).collect()}
    for i, (line, basic, outcome) in enumerate(CASES, start=1):
        row = parsed[i]
        assert row.valid_basic is basic, line
        assert row.valid_extended is (outcome is not None), line
        if outcome is not None:
            assert row.has_retweet_key is (outcome == "retweet"), line


def test_big_ids_stay_exact(spark):
    df = lines_frame(spark, [CASES[2][0]])
    row = ingest.extended_tweets(df).collect()[0]
    assert row.tweet_id == 9007199254740993 and row.text == ""


def test_flattened_fields_follow_the_rules_on_odd_rows(spark):
    parsed = ingest.parse_lines(read_lines(spark, tables("odd"))).collect()
    for row in parsed:
        expected = rules.fields(row.value)
        for key, value in expected.items():
            assert getattr(row, key) == value, (key, row.value[:200])
        assert row.valid_basic == rules.valid_basic(expected)
        assert row.valid_extended == rules.valid_extended(expected)


def test_quarantine_and_typed_table_cover_every_line_once(spark):
    lines = read_lines(spark, tables("odd"))
    parsed = ingest.parse_lines(lines)
    valid = parsed.where("valid_extended").count()
    rejected = ingest.quarantine_rows(parsed).collect()
    assert valid + len(rejected) == lines.count()
    for row in rejected:
        assert row.reason == rules.reason(rules.fields(row.value))


def test_extended_implies_basic(spark):
    parsed = ingest.parse_lines(read_lines(spark, tables("odd")))
    assert parsed.where("valid_extended and not valid_basic").count() == 0


def test_shard_selection(spark):
    lines = read_lines(spark, tables("sf0.001"))
    shards = sorted(r.shard for r in lines.select("shard").distinct().collect())
    one = select_shards(lines, f"{shards[0]},{shards[0]},no-such-shard")
    assert one.count() == lines.where(lines.shard == shards[0]).count()
    prefix = shards[0].rsplit("/", 2)[0]
    assert select_shards(lines, prefix).count() == lines.where(lines.shard.startswith(prefix)).count()
    assert select_shards(lines, None).count() == lines.count()
