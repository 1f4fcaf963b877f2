from decimal import ROUND_HALF_UP, Decimal

from builders import ms, response, responses

from marketlake.operators import payloads
from marketlake.plans.parsing import decimal_candles

H1 = ms("2024-02-01 10:00:00")
H2 = ms("2024-02-01 11:00:00")


def _brute(rows):
    """Expected decimal records, computed point by point from the landed text."""
    out = {}
    for rid, points in rows:
        for pos, p in enumerate(points):
            t, *vals = p
            if t is None or any(v is None for v in vals):
                continue
            try:
                nums = [Decimal(str(v)) for v in vals]
            except ArithmeticError:
                continue
            if any(n.is_nan() for n in nums):
                continue
            rounded = [n.quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP) for n in nums]
            if any(abs(n) >= Decimal(10) ** 12 for n in rounded):
                continue
            out[(rid, pos)] = tuple(rounded)
    return out


def test_decimal_candles_match_brute_force(spark):
    landed = [
        (1, [[H1, "42000.123456785", "42010.5", "41990", "42005.000000004", "12.5"],
             [H2, 1, 2, 0.5, 1.5, 0]]),
        # made-up odd points: a price past DECIMAL(20,8), non-numeric text, a missing volume
        (2, [[H1, "1000000000000", "1000000000001", "1", "2", "3"],
             [H2, "abc", "2", "1", "1.5", "1"],
             [H2, "1", "2", "1", "1.5", None]]),
    ]
    rows = [response(rid, pts) for rid, pts in landed]
    got = {
        (r["response_id"], r["pos"]): (r["open"], r["high"], r["low"], r["close"], r["volume"])
        for r in decimal_candles(payloads.candle_points(responses(spark, rows)), "base").collect()
    }
    assert got == _brute(landed)
    assert got[(1, 0)][0] == Decimal("42000.12345679")
