import collections

from helpers import close, table
import pymodel
from hotfeed.plans import lexicon, ratings


def usable(folder):
    out = []
    for r in table(folder, "title_ratings"):
        s = (r["sentiment"] or "").strip().upper()
        if s in ("POSITIVE", "NEUTRAL", "NEGATIVE"):
            out.append((r["title"], r["rater"], s))
    return out


def test_agreement_majority_and_pairs(spark, sf001):
    u = usable(sf001)
    conf = collections.Counter((pymodel.label(t), s) for t, _, s in u)
    assert {(r[0], r[1]): r[2] for r in ratings.label_agreement(spark, sf001).collect()} == dict(conf)
    per = collections.defaultdict(list)
    for t, who, s in u:
        per[t].append((who, s))
    got = {r.title: r for r in ratings.majority_rating(spark, sf001).collect()}
    assert set(got) == set(per)
    for t, lst in per.items():
        c = collections.Counter(s for _, s in lst).most_common()
        tie = len(c) > 1 and c[0][1] == c[1][1]
        r = got[t]
        assert (r.ratings, r.label, r.votes, r.raters) == (len(lst), None if tie else c[0][0], c[0][1],
                                                          len({w for w, _ in lst}))
    agree = {r.title: r for r in ratings.rater_agreement(spark, sf001).collect()}
    for t, lst in per.items():
        n = len(lst)
        if n < 2:
            assert t not in agree
            continue
        same = sum(1 for i in range(n) for j in range(i + 1, n) if lst[i][1] == lst[j][1])
        r = agree[t]
        assert (r.ratings, r.total_pairs, r.agreeing_pairs) == (n, n * (n - 1) // 2, same)
        assert close(r.agreement, same / (n * (n - 1) / 2))


def test_custom_lexicon_matches_plain_python(spark, sf001):
    words = set()
    for e in table(sf001, "lexicon_entries"):
        pol = (e["polarity"] or "").strip().lower()
        w = (e["word"] or "").strip().lower()
        if pol in ("positive", "negative") and w:
            words.add((w, pol))
    titles = set()
    for m in table(sf001, "topic_messages"):
        f, _ = pymodel.decode(m["value"])
        if f is not None:
            titles.add(f["title"])
    want = {}
    for t in titles:
        toks = pymodel.tokens(t)
        p = n = 0
        for w, pol in words:
            if any(pymodel.is_ideograph(ch) for ch in w):
                h = 1 if t and w in t else 0
            else:
                h = toks.count(w)
            if pol == "positive":
                p += h
            else:
                n += h
        want[t] = (p, n, (p > n) - (p < n))
    got = {r.title: (r.pos_hits, r.neg_hits, r.sentiment_score)
           for r in lexicon.custom_lexicon_score(spark, sf001).collect()}
    assert got == want
