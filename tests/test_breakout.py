import datetime as dt

import brute
import pymodel
from hotfeed.plans import breakout
from hotfeed.sources.tables import read_table


def outcomes(folder):
    """first_seen and later rise of every title that stayed below rank 10 in its first hour."""
    titles = {}
    for r in brute.valid_records(folder):
        if r["title"] is not None and r["rank"] >= 1:
            titles.setdefault(r["title"], []).append(r)
    out = {}
    for t, rs in titles.items():
        start = min(r["ts"] for r in rs)
        late = [r["ts"] - start > dt.timedelta(hours=1) for r in rs]
        if all(r["rank"] > 10 or l for r, l in zip(rs, late)):
            out[t] = start, any(r["rank"] <= 10 and l for r, l in zip(rs, late))
    return out


def test_beats_the_share_of_risers(spark, data_root):
    folder = f"{data_root}/sf0.1"
    want = outcomes(folder)
    got = {r.title: r for r in breakout.breakout_forecast(spark, folder).collect()}
    assert {t: r.first_seen.astimezone(dt.timezone.utc).replace(tzinfo=None) for t, r in got.items()} == {t: w[0] for t, w in want.items()}
    held = [t for t in want if pymodel.record_id(t, 0)[-1] in "012"]
    others = [w[1] for t, w in want.items() if t not in set(held)]
    share = sum(others) / len(others)
    error = sum((got[t].probability - want[t][1]) ** 2 for t in held)
    plain = sum((share - want[t][1]) ** 2 for t in held)
    assert sum(want[t][1] for t in held) >= 50 and error < 0.9 * plain


def test_form_on_odd_and_empty_tables(spark, odd, tmp_path):
    got = breakout.breakout_forecast(spark, odd).collect()
    assert {r.title for r in got} == set(outcomes(odd)) and all(0 <= r.probability <= 1 for r in got)
    read_table(spark, odd, "topic_messages").limit(0).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert breakout.breakout_forecast(spark, str(tmp_path)).count() == 0
