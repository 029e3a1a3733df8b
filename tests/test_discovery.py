"""Key search, audience sketches and suggested locations, against plain versions."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfline.plans import key_discovery, locations
from shelfline.plans.reports import latest_users
from shelfline.plans.snapshot import Snapshot
from shelfline.sources.tables import new_run_dir
from tests.conftest import data_dir


def plain_keys(rows, columns):
    rows, keys = set(rows), {}
    for size in range(1, len(columns) + 1):
        for at in combinations(range(len(columns)), size):
            values = {tuple(row[i] for i in at) for row in rows}
            if rows and len(values) >= 0.99 * len(rows) and not any(set(key) <= set(at) for key in keys):
                keys[at] = (",".join(columns[i] for i in at), len(values), len(rows),
                            sum(None in [row[i] for i in at] for row in rows))
    return sorted(keys.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidate_keys_match_trying_all_sets(spark, scale):
    folder = data_dir(scale)
    got = defaultdict(list)
    for r in key_discovery.candidate_keys_job(spark, folder).collect():
        got[r.table_name].append(tuple(r)[1:])
    for name in ("books", "users", "ratings"):
        table = spark.read.parquet(f"{folder}/wh_{name}.parquet")
        assert sorted(got[name]) == plain_keys([tuple(r) for r in table.collect()], table.columns)


def test_keys_of_odd_tables(spark):
    def keys(rows, ddl):
        return list(key_discovery.candidate_keys(spark.createDataFrame(rows, ddl), new_run_dir(spark, "test")))
    assert keys([], "a int, b int") == []
    assert keys([(None, None)] * 3, "a int, b int") == [("a", 1, 1, 1), ("b", 1, 1, 1)]
    assert keys([(1, None), (None, 1), (1, 1)], "a int, b int") == [("a,b", 3, 3, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggested_locations(spark, scale):
    folder = data_dir(scale)
    users = [(r.user_id, *(None if (v or "").lower() in ("", "n/a") else v.lower() for v in (r.city, r.state, r.country)))
             for r in latest_users(Snapshot(spark, folder).table("user_rows")).collect()]
    by_city, by_state = defaultdict(Counter), defaultdict(Counter)
    for _, city, state, country in users:
        if city and state and country:
            by_city[city][state] += 1
            by_state[state][country] += 1

    def suggest(known, counts):
        own = counts.get(known)
        if not own:
            return None, 0, None
        value = min(own, key=lambda v: (-own[v], v.encode()))
        return value, own.total(), own[value] / own.total()

    want = []
    for user, city, state, country in users:
        if state and country:
            continue
        state, n, share = (state, None, None) if state else suggest(city, by_city)
        want.append((user, city, state, n, share, *((country, None, None) if country else suggest(state, by_state))))
    got = [tuple(r) for r in locations.completed_locations_job(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_share_of_right_suggestions(spark):
    # Made-up users: a city tells the state; only two of three users of a state share its country.
    rows = [(i, f"city{i % 30}", f"State{i % 6}", f"land{i % 6}" if i % 3 else "n/a elsewhere") for i in range(3000)]
    rows += [(5000, "city1", "", None), (5001, None, "State1", "land1")]
    users = locations.known_parts(spark.createDataFrame(rows, "user_id int, city string, state string, country string"))
    got = {r.part: r for r in locations.suggestion_accuracy(users).collect()}
    hidden = got["state"].hidden
    assert 500 < hidden < 700 and tuple(got["state"]) == ("state", hidden, hidden, hidden)
    assert got["country"].suggested == hidden and 0.55 * hidden < got["country"].right <= hidden
