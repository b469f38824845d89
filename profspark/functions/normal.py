"""Standard normal quantile and upper tail as Spark SQL arithmetic.

Spark SQL has neither ``erf`` nor an inverse normal CDF, so both are written
out here as SQL expressions and stay inside whole-stage code generation.

* ``normal_quantile_sql`` is Wichura's algorithm AS 241 (PPND16, Applied
  Statistics 37, 1988), accurate to about 1e-16.
* ``normal_upper_tail_sql`` is Hill's algorithm AS 66 (Applied Statistics 22,
  1973), the tail used by Royston's Shapiro-Wilk routine.
"""

from __future__ import annotations

from profspark.functions.sqltext import dbl, poly

# AS 241 coefficients, central region |p - 0.5| <= 0.425 (numerator a0..a7).
A = [
    3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
    13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
    33430.575583588128105, 2509.0809287301226727,
]
# Denominator b1..b7 of the central region (b0 = 1).
B = [
    1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
    21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
    5226.495278852545925,
]
# Intermediate region r <= 5 (numerator c0..c7, denominator d0..d7 with d0 = 1).
C = [
    1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
    3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
    0.0227238449892691845833, 7.7454501427834140764e-4,
]
D = [
    1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
    0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
    1.05075007164441684324e-9,
]
# Far tail r > 5 (numerator e0..e7, denominator f0..f7 with f0 = 1).
E = [
    6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
    0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
    2.71155556874348757815e-5, 2.01033439929228813265e-7,
]
FF = [
    1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
    7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
    2.04426310338993978564e-15,
]


def normal_quantile_sql(p: str) -> str:
    """SQL text of the z with Phi(z) = p for 0 < p < 1 (NULL outside); ``p`` is SQL."""
    q = f"(({p}) - 0.5D)"
    rc = f"(0.180625D - {q} * {q})"
    central = f"({q} * {poly(A, rc)} / {poly(B, rc)})"
    r = f"sqrt(-ln(least({p}, 1.0D - ({p}))))"
    mid = f"({poly(C, f'{r} - 1.6D')} / {poly(D, f'{r} - 1.6D')})"
    far = f"({poly(E, f'{r} - 5.0D')} / {poly(FF, f'{r} - 5.0D')})"
    tail = f"(CASE WHEN {r} <= 5.0D THEN {mid} ELSE {far} END)"
    return (
        f"(CASE WHEN ({p}) <= 0.0D OR ({p}) >= 1.0D THEN CAST(NULL AS DOUBLE) "
        f"WHEN abs({q}) <= 0.425D THEN {central} "
        f"WHEN {q} < 0.0D THEN -{tail} ELSE {tail} END)"
    )


# AS 66 constants: split point, rational coefficients of the two regions.
UTZERO, CON = 18.66, 1.28
P_ = 0.398942280444
Q_ = 0.399903438504
R_ = 0.398942280385
A1, A2, A3 = 5.75885480458, 2.62433121679, 5.92885724438
B1, B2 = -29.8213557807, 48.6959930692
C1, C2, C3, C4, C5, C6 = (
    -3.8052e-8, 3.98064794e-4, -0.151679116635, 4.8385912808, 0.742380924027, 3.99019417011,
)
D1, D2, D3, D4, D5 = 1.00000615302, 1.98615381364, 5.29330324926, -15.1508972451, 30.789933034


def normal_upper_tail_sql(z: str) -> str:
    """SQL text of Q(z) = 1 - Phi(z); ``z`` is SQL (a column name is cheapest)."""
    az = f"abs({z})"
    y = f"(0.5D * {az} * {az})"
    near = (
        f"(0.5D - {az} * ({dbl(P_)} - {dbl(Q_)} * {y} / ({y} + {dbl(A1)} + {dbl(B1)} / "
        f"({y} + {dbl(A2)} + {dbl(B2)} / ({y} + {dbl(A3)})))))"
    )
    far = (
        f"({dbl(R_)} * exp(-{y}) / ({az} + {dbl(C1)} + {dbl(D1)} / ({az} + {dbl(C2)} + {dbl(D2)} / "
        f"({az} + {dbl(C3)} + {dbl(D3)} / ({az} + {dbl(C4)} + {dbl(D4)} / ({az} + {dbl(C5)} + "
        f"{dbl(D5)} / ({az} + {dbl(C6)})))))))"
    )
    q = f"(CASE WHEN {az} <= {dbl(CON)} THEN {near} WHEN {az} > {dbl(UTZERO)} THEN 0.0D ELSE {far} END)"
    return f"(CASE WHEN ({z}) IS NULL THEN CAST(NULL AS DOUBLE) WHEN ({z}) >= 0.0D THEN {q} ELSE 1.0D - {q} END)"
