"""Strength sessions with their exercises."""

import datetime as dt

from stridelake.operators import documents as D
from stridelake.operators import strength as S
from stridelake.sources.schemas import LANDED

AS_OF = dt.date(2026, 1, 4)
T = dt.datetime(2026, 1, 4, 20, 0)


def session(activity, day, sets):
    return (1, f"strength_training_{day}_{activity}.json", T, activity, str(day), "Gym", 1800.0, 1500.0, 200.0,
            110.0, 150.0, 10, 8, 80, 30.0, 5, 1.5, 0.5, "BASE", 60.0, None, None, None, None, sets)


def test_sessions_list_exercises_most_sets_first(spark):
    squat, row, unknown = ("LEGS", "SQUAT"), ("BACK", "ROW"), (None, "MYSTERY")
    sets = [
        ("ACTIVE", "2026-01-04T18:00:00", 10, 60000.0, 30.0, [squat]),
        ("ACTIVE", "2026-01-04T18:02:00", 8, 65000.0, 30.0, [squat, squat]),
        ("ACTIVE", "2026-01-04T18:04:00", 0, 20000.0, 30.0, [row]),
        ("ACTIVE", "2026-01-04T18:06:00", 5, None, 30.0, [unknown]),
        ("REST", None, None, None, 60.0, [row]),
    ]
    docs = spark.createDataFrame(
        [session("1", AS_OF, sets), session("2", AS_OF - dt.timedelta(days=1), []), session("3", AS_OF - dt.timedelta(days=20), sets)],
        LANDED["strength_docs"],
    )
    got = {r.activity_id: r for r in S.strength_summary(D.flatten_strength_sessions(docs), D.flatten_strength_sets(docs), AS_OF).collect()}
    assert set(got) == {"1", "2"}
    assert [(e.category, e.name, e.sets, e.total_reps, e.max_weight_kg) for e in got["1"].exercises] == [
        ("LEGS", "SQUAT", 2, 18, 65000.0),
        ("BACK", "ROW", 1, None, 20000.0),
    ]
    assert got["2"].exercises == []
    assert (got["1"].duration_min, got["1"].total_sets) == (30.0, 10)
