"""Adjacency and spatial statistics for map shapes.

A *unit* is a shape with a value in a cross-section. A cross-section has at most one unit per shape
of its region type, which bounds window partition sizes regardless of the number of input entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    json_tuple,
    lit,
    sqrt,
    try_divide,
    when,
)

from macroloom.functions.core import select_by_code, clip
from macroloom.operators.maps import CROSS_SECTION_KEY, GROUP_KEY

# Below this threshold, the adjacency structure cannot distinguish a spillover from a common shock.
_MIN_INFORMATION = 1e-6


def parse_polygons(shapes: DataFrame) -> DataFrame:
    """Parse Polygon and MultiPolygon geometries into ``vertices``, dropping unparseable shapes."""
    coordinates = col("coordinates")
    polygon_schema = "array<array<array<double>>>"
    rings_by_type = {
        "Polygon": from_json(coordinates, polygon_schema),
        "MultiPolygon": flatten(from_json(coordinates, f"array<{polygon_schema}>")),
    }
    return (
        shapes.select("*", json_tuple("geometry_json", "type", "coordinates"))
        .toDF(*shapes.columns, "type", "coordinates")
        .select(
            "shape_id",
            "region_type",
            "name",
            flatten(select_by_code(col("type"), rings_by_type)),
        )
        .toDF("shape_id", "region_type", "name", "vertices")
        .where(col("vertices").isNotNull())
    )


def find_adjacent_shapes(polygons: DataFrame) -> DataFrame:
    """Return ``shape_id``, ``contact_id`` pairs of the same region type that share a vertex.

    Includes self-pairs. The vertex is part of the join key, so only adjacent shapes are compared.
    """
    vertices = polygons.select(
        "region_type", "shape_id", explode("vertices").alias("vertex")
    )
    vertices = vertices.distinct()
    neighbour_vertices = vertices.withColumnRenamed("shape_id", "contact_id")
    adjacency = vertices.join(neighbour_vertices, ["region_type", "vertex"]).select(
        "shape_id", "contact_id"
    )
    return adjacency.union(polygons.select("shape_id", "shape_id")).distinct()


def build_spatial_units(entries: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the cross-section key, ``shape_id`` and ``value`` of polygons with non-null values."""
    regions = polygons.select(
        "shape_id", "region_type", col("name").alias("region_name")
    )
    non_null_entries = entries.where(col("value").isNotNull())
    units = non_null_entries.join(regions, ["region_type", "region_name"])
    return units.select(*CROSS_SECTION_KEY, "shape_id", "value").repartition(
        *CROSS_SECTION_KEY
    )


def with_neighbour_means(
    units: DataFrame, adjacency: DataFrame, **means: Column
) -> DataFrame:
    """Add ``degree``, the number of neighbouring units, and the means of expressions over them."""
    is_self = col("shape_id") == col("contact_id")
    passthrough_columns = [
        name
        for name in units.columns
        if name not in (*CROSS_SECTION_KEY, "shape_id", "degree")
    ]
    return (
        units.join(adjacency, "shape_id")
        .groupBy(*CROSS_SECTION_KEY, "contact_id")
        .agg(
            bool_or(is_self).alias("_is_unit"),
            count_if(~is_self).alias("degree"),
            *(
                F.max(when(is_self, col(name))).alias(name)
                for name in passthrough_columns
            ),
            *(avg(when(~is_self, expr)).alias(name) for name, expr in means.items()),
        )
        .where("_is_unit")
        .drop("_is_unit")
        .withColumnRenamed("contact_id", "shape_id")
    )


def _demean(name: str) -> Column:
    return col(name) - avg(name).over(Window.partitionBy(CROSS_SECTION_KEY))


def morans_i(units: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute binary-weighted Moran's I per cross-section; null with no pairs or zero variance."""
    z, degree = col("z"), col("degree")
    lagged = with_neighbour_means(
        units.withColumn("z", _demean("value")), adjacency, z_around=z
    )
    # Both sums count every pair twice, so the double counting cancels out.
    mean_product = try_divide(F.sum(z * col("z_around") * degree), F.sum(degree))
    has_variance = F.min("value") < F.max("value")
    return lagged.groupBy(CROSS_SECTION_KEY).agg(
        count("*").alias("unit_count"),
        (F.sum(degree) / 2).cast("bigint").alias("pair_count"),
        when(has_variance, try_divide(mean_product, avg(z * z))).alias("morans_i"),
    )


def fit_spatial_lag(units: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Fit ``value = rho * neighbours' mean + date effect + noise`` for every series group.

    Least squares would overestimate ``rho``, since a region also affects its neighbours. Instead,
    ``rho`` is chosen so that residuals are uncorrelated with neighbouring residuals: the quadratic
    moment condition ``e'Pe = 0`` of Lee (2007). With W the row-standardised adjacency matrix of n
    units, ``P = W + I / (n - 1)`` accounts for the date effects. The moment is a quadratic in
    ``rho`` whose coefficients are sums over units, so no matrix is materialized. Units without
    neighbours carry no information about ``rho`` and are excluded.
    """
    connected = with_neighbour_means(units, adjacency, around=col("value")).where(
        "degree > 0"
    )
    centred = connected.withColumns(
        {
            "n": count("*").over(Window.partitionBy(CROSS_SECTION_KEY)),
            "y": _demean("value"),
            "x": _demean("around"),
        }
    )
    y = col("y")
    x = col("x")
    n = col("n")
    degree = col("degree")
    lagged = with_neighbour_means(
        centred, adjacency, wy=y, wx=x, back=try_divide(lit(1), degree)
    )
    py = col("wy") + y / (n - 1)
    px = col("wx") + x / (n - 1)
    mean_inverse_degree = col("back")
    # Per-unit term of trace(PP + PP'); moment variance = trace * squared noise variance.
    information = (
        mean_inverse_degree
        + 1 / degree
        - ((degree * mean_inverse_degree) ** 2 + 1 + 2 / (n - 1)) / n
    )
    sums = lagged.groupBy(GROUP_KEY).agg(
        F.round(F.sum(1 / n)).cast("bigint").alias("period_count"),
        count("*").alias("observation_count"),
        F.sum(y * py).alias("constant"),
        F.sum(y * px + x * py).alias("linear"),
        F.sum(x * px).alias("quadratic"),
        F.sum(information).alias("information"),
        F.sum(y * y).alias("yy"),
        F.sum(x * y).alias("xy"),
        F.sum(x * x).alias("xx"),
    )
    return _solve_spatial_lag(sums)


def _solve_spatial_lag(sums: DataFrame) -> DataFrame:
    constant = col("constant")
    linear = col("linear")
    quadratic = col("quadratic")
    discriminant = linear * linear - 4 * constant * quadratic
    slope = when(discriminant > 0, sqrt(discriminant))
    # If there is no real root, use the parabola's vertex, which is closest to the moment condition.
    root = coalesce(
        try_divide(2 * constant, linear + slope), try_divide(linear, 2 * quadratic)
    )
    is_identified = (col("information") > _MIN_INFORMATION) & (
        col("yy") > _MIN_INFORMATION**2
    )
    rho = col("rho")
    residual_sum_squares = F.abs(
        col("yy") - 2 * rho * col("xy") + rho * rho * col("xx")
    )
    variance = residual_sum_squares / (col("observation_count") - col("period_count"))
    return sums.withColumn("rho", when(is_identified, clip(root, 1.0))).select(
        *GROUP_KEY,
        "period_count",
        "observation_count",
        "rho",
        try_divide(variance * sqrt("information"), slope).alias("std_error"),
        sqrt(variance).alias("residual_sd"),
    )
