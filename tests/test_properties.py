"""Random small feeds: every tie policy and counting mode equals a brute-force count."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from buzzboard.plans.leaderboards import mention_boards, record_boards
from tests.feed_rows import record, records_frame

# Made-up names, with case and space variants, a comma inside a name and non-ASCII text.
NAMES = ["Alpha", "alpha", " Alpha", "Beta", "Smith, John", "Ørn", "", "Gamma"]
DATES = ["20150218000000", "20150218235959", "20150219120000", "20150230000000", "2015021", None]

piece = st.builds(lambda n, o: n if o is None else f"{n},{o}", st.sampled_from(NAMES), st.one_of(st.none(), st.integers(0, 99)))
names = st.one_of(st.none(), st.just(""), st.lists(piece, min_size=1, max_size=6).map(";".join))
row = st.tuples(st.sampled_from(DATES), names)


def strict_day(date):
    import datetime as dt

    if date is None or len(date) != 14 or not date.isdigit():
        return None
    try:
        return dt.datetime.strptime(date, "%Y%m%d%H%M%S").date()
    except ValueError:
        return None


def topics(all_names):
    if not all_names:
        return []
    return [p.split(",", 1)[0] for p in all_names.split(";")]


def brute_force(rows, by_record, ties, k):
    counts = defaultdict(Counter)
    for date, all_names in rows:
        day = strict_day(date)
        if day is None:
            continue
        ts = topics(all_names)
        if by_record:
            ts = set(t for t in ts if t != "")
        counts[day].update(ts)
    boards = {}
    for day, c in counts.items():
        ordered = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))
        if not ordered:
            continue
        if ties == "keep":
            kept = [(t, n) for t, n in ordered if 1 + sum(1 for _, m in ordered if m > n) <= k]
        elif ties == "exact":
            kept = ordered[:k]
        else:
            best = {}
            for t, n in ordered:
                best.setdefault(n, t)
            kept = sorted(((t, n) for n, t in best.items()), key=lambda kv: -kv[1])[:k]
        boards[day] = kept
    return boards


def as_dict(df, key):
    return {r.date: [(e.topic, e["count"]) for e in r[key]] for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25), st.integers(1, 3))
def test_boards_equal_brute_force(spark, rows, k):
    frame = records_frame(spark, [record(f"r{i}", d, n, "20150220000000.gkg.csv") for i, (d, n) in enumerate(rows)])
    for ties in ("keep", "exact", "distinct"):
        assert as_dict(mention_boards(frame, k, ties), "result") == brute_force(rows, False, ties, k)
        assert as_dict(record_boards(frame, k, ties, day="strict"), "results") == brute_force(rows, True, ties, k)
