"""Running daily balances against a brute-force model on hand-made rows.

All addresses and hashes here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators.accounts import daily_balances
from ledgerflow.sources.schemas import fact_schema


def model(rows, denom):
    """Literal reading: per account, sum in (height, hash) order; per date,
    the balance after the account's last row of that date."""
    legs = []
    for r in rows:
        if r["denom"] != denom:
            continue
        a = r["amount"]
        v = 0 if a == "" else (int(a) if a.isdigit() else None)
        if r["recipient"] is not None:
            legs.append((r["recipient"], r, v))
        if r["sender"] is not None:
            legs.append((r["sender"], r, None if v is None else -v))
    out = {}
    for acct in {a for a, _, _ in legs}:
        mine = sorted([(r["block_height"], r["hash"], r, v) for a, r, v in legs if a == acct], key=lambda x: x[:2])
        for h, hsh, r, _ in mine:
            upto = sum(v for hh, hs, _, v in mine if (hh, hs) <= (h, hsh) and v is not None)
            day = r["block_timestamp"].date()
            key = (acct, day)
            if key not in out or (h, hsh) >= out[key][0]:
                out[key] = ((h, hsh), Decimal(upto), r["block_timestamp"], h)
    return {k: (v[1], v[2], v[3]) for k, v in out.items()}


def test_matches_model_across_buckets_and_out_of_order_days(spark):
    rnd = random.Random(7)
    accts = ["lx1hot", "lx1a", "lx1b", None]
    t0 = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(400):
        h = 100 + rnd.randrange(60)
        # Time mostly grows with height, but some heights carry an earlier or
        # later day, as a block delivered twice with different times would.
        day = (h - 100) // 10 + (rnd.choice([-3, 0, 0, 0, 2]) if h % 7 == 0 else 0)
        sender = rnd.choice(accts)
        recipient = "lx1hot" if rnd.random() < 0.4 else rnd.choice(accts)
        amount = rnd.choice(["5", "17", "", "12x", "900"])
        rows.append({"hash": f"H{i:04d}", "event_type": "transfer", "block_height": h,
                     "block_timestamp": t0 + dt.timedelta(days=day, seconds=i), "tx_hash": f"T{i}",
                     "recipient": recipient, "sender": sender, "amount": amount,
                     "denom": rnd.choice(["nhash", "nhash", "usd.coin"])})
    schema = fact_schema("coin_transfer")
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = {(r.account, r.date): (r.balance, r.timestamp, r.height)
           for r in daily_balances(df, "nhash", bucket_width=7).collect()}
    assert got == model(rows, "nhash")
