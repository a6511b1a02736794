"""Roster extraction on made-up poll bodies covering each failure rule."""

import datetime as dt

from encore.functions import roster

T = dt.datetime(2024, 3, 1)

# Poll bodies invented for the test.
BODIES = [
    (1, 200, '{"message": "success", "number": 2, "people": [{"craft": "A", "name": "Ann"}, {"craft": "B"}]}'),
    (2, 200, '{"number": "3", "people": []}'),
    (3, 200, '{"number": 5, "people": [{"craft": "A", "na'),
    (4, 503, "<html><body>Service Unavailable</body></html>"),
    (5, 429, None),
    (6, 200, '{"message": "success", "people": [{"craft": "A", "name": "x"}]}'),
    (7, 200, '{"number": 1, "people": "nobody"}'),
    (8, 200, '{"number": 1, "people": [1, 2]}'),
    (9, 200, '{"number": "two", "people": [{"craft": "\\u00c9toile", "name": "Zo\\u00eb"}]}'),
    (10, 200, None),
    (11, 200, '{"number": 1, "people": []} trailing'),
    (12, 200, '{"number": 1, "people": []}{"number": 1, "people": []}'),
    (13, 200, '{"number": 1, "people": []},{"number": 1, "people": []}'),
    (14, 200, "{'number': 1, 'people': []}"),
    (15, 200, '{"number": 1, "people": ["{x"]}'),
    (16, 200, '{"number": " 7 ", "people": []}'),
    (17, 200, '{"number": 1, "number": 2, "people": []}'),
    (18, 200, '{"x": {"a": 1, "a": 2}, "number": 3, "people": [{"craft": "A", "name": "B", "name": "C"}]}'),
    (19, 200, '{"number": 1, "people": "[]"}'),
    (20, 200, '{"number": 1, "people": []}],['),
]


def test_extract_rules(spark):
    feeds = spark.createDataFrame([(i, T, s, p) for i, s, p in BODIES],
                                  "fetch_id bigint, fetched_at timestamp_ntz, http_status int, payload string")
    out = {r.fetch_id: r for r in roster.extract_roster(feeds).collect()}
    assert not out[1].used_default and out[1].number == 2
    assert [(p.craft, p.name) for p in out[1].people] == [("A", "Ann"), ("B", None)]
    assert not out[2].used_default and out[2].number == 3 and out[2].people == []
    for failed in (3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 19, 20):
        assert out[failed].used_default, failed
        assert out[failed].number == 1
        assert [(p.craft, p.name) for p in out[failed].people] == [("Halcyon", "Fallback Crew")]
    assert not out[16].used_default and out[16].number is None
    assert not out[9].used_default and out[9].number is None
    assert [(p.craft, p.name) for p in out[9].people] == [("Étoile", "Zoë")]
    # Of a repeated key the last value counts, and a repeat elsewhere doesn't matter.
    assert not out[17].used_default and out[17].number == 2
    assert not out[18].used_default and out[18].people[0].name == "C"
    msgs = {(r.fetch_id, r.position): r for r in roster.roster_messages(feeds).collect()}
    assert msgs[(1, 1)].message == "Ann is currently in space flying on the A! Hello! :)"
    assert msgs[(1, 2)].message is None
    assert (2, 1) not in msgs
    assert msgs[(4, 1)].message == "Fallback Crew is currently in space flying on the Halcyon! Hello! :)"
    assert msgs[(4, 1)].number == 1 and msgs[(4, 1)].used_default
