"""Common table expressions for the ``*_SQL`` constants, in DuckDB's dialect.

Those constants restate the queries in the plainest way, with no regard for scale. The tests
compare the two. A group, where there is one, is the column ``g``.
"""

from __future__ import annotations

from farfield.queries.settings import D, M


def build_query(*parts: str) -> str:
    """Join named subqueries and, last, the query that uses them."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def valid(dim: int = 2, coords: str = "coords") -> str:
    plausible = f"list_filter({coords}, lambda v: abs(v) <= 1e9)"
    return f"coalesce(len({coords}) = {dim} AND len({plausible}) = {dim}, false)"


def squared_distance(a: str, b: str, dim: int = 2) -> str:
    terms = (
        f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1)
    )
    return f"({' + '.join(terms)})"


def table(name: str, query: str) -> str:
    return f"{name} AS MATERIALIZED ({query})"


POINTS = table("pts", f"SELECT point_id, set_id, coords FROM points WHERE {valid()}")

VECTORS = table(
    "pts",
    f"SELECT vector_id AS point_id, coords FROM feature_vectors WHERE {valid(16)}",
)

CLOUD = table(
    "pts",
    f"""SELECT row_number() OVER () AS point_id, *
    FROM (SELECT scan_id, [x, y, z] AS coords FROM scan_points) WHERE {valid(3)}""",
)

READINGS = table(
    "readings",
    f"""SELECT DISTINCT reading_id AS point_id, coords,
        epoch_us(event_time) AS instant, epoch_us(received_at) AS received,
        make_timestamp(epoch_us(event_time)) AS event_time
    FROM point_feed WHERE event_time IS NOT NULL AND {valid()}""",
)

_FIELD_PATTERN = r"[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"


def lines(text: str = "line_text") -> str:
    """``lines``: each row of ``point_lines``, with ``coords`` if its text is a good line."""
    return table(
        "lines",
        f"""SELECT * EXCLUDE (fields), CASE WHEN list_count(fields) = len(fields)
            AND list_max(fields) <= 1e9 AND list_min(fields) >= -1e9 THEN fields END AS coords
        FROM (
            SELECT *, list_transform(string_split({text}, ','), lambda f: TRY_CAST(
                CASE WHEN regexp_full_match(f, '{_FIELD_PATTERN}') THEN trim(f, E' \\t\\r') END AS DOUBLE
            )) AS fields
            FROM point_lines)""",
    )


LINES = lines()

OUTLIER_CLASS = (
    f"CASE WHEN n7 <= {M} THEN 'sure' WHEN n3 <= {M} THEN 'uncertain' ELSE 'inlier' END"
)


def totals(m: int | str = M) -> str:
    """The two outlier totals, as aggregates over cells."""
    return f"""coalesce(sum(n) FILTER (n7 <= {m}), 0)::BIGINT AS sure_outliers,
        coalesce(sum(n) FILTER (n3 <= {m} AND n7 > {m}), 0)::BIGINT AS uncertain_points"""


def layout(which: str = "current", dim: int = 2, name: str = "centers") -> str:
    chosen = f"layout = '{which}' AND {valid(dim)}"
    return table(name, f"SELECT center_id, coords FROM given_centers WHERE {chosen}")


def grid(
    source: str = "pts", d: float | str = D, group: str = "0", prefix: str = ""
) -> str:
    """``placed`` rows, their ``cells``, and ``blocks``: the cells with ``n3`` and ``n7``."""
    side = f"(({d})::DOUBLE / (2 * sqrt(2)))"
    return f"""{prefix}placed AS MATERIALIZED (
        SELECT *, {group} AS grid_group,
            floor(coords[1] / {side})::BIGINT AS cell_i, floor(coords[2] / {side})::BIGINT AS cell_j
        FROM {source}),
    {prefix}cells AS MATERIALIZED (
        SELECT grid_group AS g, cell_i, cell_j, count(*) AS n FROM {prefix}placed GROUP BY 1, 2, 3),
    {prefix}reached AS (
        SELECT g, cell_i + di AS cell_i, cell_j + dj AS cell_j,
            (sum(n) FILTER (di = 0 AND dj = 0))::BIGINT AS n,
            coalesce(sum(n) FILTER (abs(di) <= 1 AND abs(dj) <= 1), 0)::BIGINT AS n3,
            sum(n)::BIGINT AS n7
        FROM {prefix}cells, range(-3, 4) a(di), range(-3, 4) b(dj) GROUP BY 1, 2, 3),
    {prefix}blocks AS (SELECT * FROM {prefix}reached WHERE n > 0)"""


def traversal(
    name: str,
    source: str,
    k: int,
    group: str = "0",
    dim: int = 2,
    reach: str = "'inf'::DOUBLE",
) -> str:
    """The farthest-first picks of each group, with ``center_rank``, ``gap`` and ``radius``."""
    return f"""{name}_steps(g, step, point_id, coords, reach) AS (
        SELECT {group}, 1, point_id, coords, {reach} FROM {source}
        UNION ALL
        SELECT g, step + 1, point_id, coords, least(reach, {squared_distance("coords", "pick", dim)})
        FROM (
            SELECT *, first_value(coords) OVER (PARTITION BY g ORDER BY reach DESC, point_id) pick
            FROM {name}_steps WHERE step <= {k} AND reach > 0)),
    {name} AS MATERIALIZED (
        SELECT g, step AS center_rank, point_id, coords, sqrt(nullif(reach, 'inf'::DOUBLE)) AS gap,
            sqrt(lead(reach) OVER (PARTITION BY g ORDER BY step)) AS radius
        FROM (
            SELECT * FROM {name}_steps
            QUALIFY row_number() OVER (PARTITION BY g, step ORDER BY reach DESC, point_id) = 1)
        QUALIFY step <= {k} AND reach > 0)"""


def clustering(
    k: int,
    l: int | str,
    source: str = "pts",
    group: str = "0",
    dim: int = 2,
    prefix: str = "",
) -> str:
    """Two-stage clustering of each group: ``picks``, ``centers``, ``members`` and ``radii``."""
    buckets = f"{{'owner': {group}, 'bucket': ((point_id % {l} + {l}) % {l})::INT}}"
    return f"""{traversal(f"{prefix}picks", source, k, buckets, dim)},
    {traversal(f"{prefix}centers", f"{prefix}picks", k, "g.owner", dim)},
    {prefix}members AS MATERIALIZED (
        SELECT g, point_id, any_value(coords) AS coords, sqrt(min(d2)) AS distance,
            arg_min(center_rank, (d2, center_rank)) AS center_rank
        FROM (
            SELECT p.*, c.center_rank, {squared_distance("p.coords", "c.coords", dim)} AS d2
            FROM (SELECT {group} AS g, point_id, coords FROM {source}) p
            JOIN {prefix}centers c USING (g))
        GROUP BY g, point_id),
    {prefix}radii AS MATERIALIZED (
        SELECT g, count(*) AS n_points, max(distance) AS radius FROM {prefix}members GROUP BY g)"""


def nearest(
    name: str = "assigned", source: str = "pts", centers: str = "centers", dim: int = 2
) -> str:
    """Each row with its nearest and its second-nearest given center."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, sqrt(d2) AS distance, lead(center_id) OVER by_distance AS second_center_id,
            sqrt(lead(d2) OVER by_distance) AS second_distance
        FROM (
            SELECT p.*, c.center_id, {squared_distance("p.coords", "c.coords", dim)} AS d2
            FROM {source} p, {centers} c)
        WINDOW by_distance AS (PARTITION BY point_id ORDER BY d2, center_id)
        QUALIFY row_number() OVER by_distance = 1)"""


def close_pairs(source: str, d: float = D, dim: int = 2) -> str:
    """A join of the rows ``a`` and ``b`` that are within ``d``, by way of slabs along one axis."""
    return f"""(SELECT *, unnest([-1, 0, 1]) AS step FROM {source}) a
        JOIN {source} b ON floor(b.coords[1] / {2 * d}) = floor(a.coords[1] / {2 * d}) + step
        AND sqrt({squared_distance("a.coords", "b.coords", dim)}) <= {d}::DOUBLE"""


def neighbor_counts(d: float = D, dim: int = 2) -> str:
    """``counted``: each point's ``n_within``."""
    pairs = close_pairs("pts", d, dim)
    return table(
        "counted", f"SELECT a.point_id, count(*) AS n_within FROM {pairs} GROUP BY 1"
    )
