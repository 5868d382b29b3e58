"""Plain-Python Vincenty inverse solution, iterated to convergence, used as
the brute-force reference for the Spark geodesic expression."""

from __future__ import annotations

import math

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    dl = math.radians(lon2 - lon1)
    big_l = math.atan2(math.sin(dl), math.cos(dl))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)

    def parts(lam):
        ss = math.hypot(cu2 * math.sin(lam), cu1 * su2 - su1 * cu2 * math.cos(lam))
        cs = su1 * su2 + cu1 * cu2 * math.cos(lam)
        sig = math.atan2(ss, cs)
        sa = 0.0 if ss == 0 else cu1 * cu2 * math.sin(lam) / ss
        c2a = 1 - sa * sa
        c2sm = 0.0 if c2a == 0 else cs - 2 * su1 * su2 / c2a
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        t = big_l + (1 - c) * F_ * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm ** 2)))
        return t, ss, cs, sig, c2a, c2sm

    # Plain fixed-point iteration first, then bisection-free secant polishing
    # for the slowly converging nearly antipodal cases.
    lam = big_l
    for _ in range(10_000):
        nxt = parts(lam)[0]
        if abs(nxt - lam) < 1e-14:
            lam = nxt
            break
        lam = nxt
    else:
        x0, x1 = big_l, parts(big_l)[0]
        h0 = x1 - x0
        for _ in range(200):
            h1 = parts(x1)[0] - x1
            if h1 == h0:
                break
            x0, h0, x1 = x1, h1, x1 - h1 * (x1 - x0) / (h1 - h0)
        lam = x1
    _, ss, cs, sig, c2a, c2sm = parts(lam)
    usq = c2a * (A * A - B * B) / (B * B)
    k1 = (math.sqrt(1 + usq) - 1) / (math.sqrt(1 + usq) + 1)
    aa = (1 + k1 * k1 / 4) / (1 - k1)
    bb = k1 * (1 - 3 * k1 * k1 / 8)
    ds = bb * ss * (c2sm + bb / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                     - bb / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return B * aa * (sig - ds) / 1000.0
