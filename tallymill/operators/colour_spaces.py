"""Conversions between sRGB, CIE Lab (D65, 2 degree observer) and HSV.

Conversions from sRGB are written in SQL so that they can be saved with a model as a built-in pipeline stage.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, least, lit, when

from tallymill.plans.quoting import quote_name

RGB = ("r", "g", "b")
LAB = ("lab_l", "lab_a", "lab_b")
HSV = ("h", "s", "v")

BYTE_MAX = 255

_NORMALISED_CHANNELS = ("_red", "_green", "_blue")

# The linear sRGB to CIE XYZ conversion matrix, and the XYZ coordinates of the D65 white point.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
WHITE_POINT = (0.95047, 1.0, 1.08883)

# The sRGB transfer function: linear up to the knee, then a power law with an offset.
SRGB_KNEE = 0.04045
SRGB_SLOPE = 12.92
SRGB_OFFSET = 0.055
SRGB_GAMMA = 2.4

# The Lab transfer function: linear up to the knee, then a cube root.
LAB_KNEE = 0.008856
LAB_SLOPE = 7.787
LAB_OFFSET = 16 / 116


def in_gamut(channels: Sequence[str] = RGB, channel_max: float = BYTE_MAX) -> Column:
    """Return a boolean column that is true when all three channels are between 0 and ``channel_max``."""
    red, green, blue = (col(name).between(0, channel_max) for name in channels)
    return red & green & blue


def with_lab(
    df: DataFrame,
    channels: Sequence[str] = RGB,
    outputs: Sequence[str] = LAB,
    passthrough: Sequence[str] | None = None,
    channel_max: float = BYTE_MAX,
) -> DataFrame:
    """Convert sRGB to Lab, returning the ``passthrough`` columns (all by default) plus L, a and b as ``outputs``.

    Channels range from 0 to ``channel_max``; use 1 for normalised input. Out-of-gamut colours produce nulls.
    """
    return _apply_conversion(
        df, _lab_steps(channels, channel_max), outputs, passthrough
    )


def with_hsv(
    df: DataFrame,
    channels: Sequence[str] = RGB,
    outputs: Sequence[str] = HSV,
    passthrough: Sequence[str] | None = None,
    channel_max: float = BYTE_MAX,
) -> DataFrame:
    """Convert sRGB to HSV in the range 0 to 1, with arguments as for ``with_lab``. Greys have hue and saturation 0."""
    return _apply_conversion(
        df, _hsv_steps(channels, channel_max), outputs, passthrough
    )


def lab_statement(table: str) -> str:
    """Build a SQL query that selects from ``table`` and adds Lab columns computed from r, g and b."""
    return _build_conversion_sql(table, _lab_steps(RGB, BYTE_MAX), LAB)


def hsv_statement(table: str) -> str:
    """Build a SQL query that selects from ``table`` and adds HSV columns computed from r, g and b."""
    return _build_conversion_sql(table, _hsv_steps(RGB, BYTE_MAX), HSV)


def with_rgb(
    df: DataFrame, lab_cols: Sequence[str] = LAB, outputs: Sequence[str] = RGB
) -> DataFrame:
    """Convert Lab to sRGB and add the channels as ``outputs``, clipped to the range 0 to 255."""
    lightness, a, b = map(col, lab_cols)
    fy = (lightness + 16) / 116
    f_xyz = (fy + a / 500, fy, fy - b / 200)
    xyz = [
        _inverse_lab_curve(value) * white for value, white in zip(f_xyz, WHITE_POINT)
    ]
    linear_rgb = _matrix_vector_product(
        np.linalg.inv(RGB_TO_XYZ).tolist(), _unpack_triple("_xyz")
    )
    converted_df = df.withColumn("_xyz", array(xyz)).withColumn(
        "_linear", array(linear_rgb)
    )
    normalised_rgb = [_linear_to_srgb(value) for value in _unpack_triple("_linear")]
    channels = [
        greatest(least(value, lit(1.0)), lit(0.0)) * BYTE_MAX
        for value in normalised_rgb
    ]
    return converted_df.select(*df.columns, *_alias_columns(channels, outputs))


def _normalise_channels(channels: Sequence[str], channel_max: float) -> dict[str, str]:
    names = [quote_name(name) for name in channels]
    is_valid = " AND ".join(f"{name} BETWEEN 0 AND {channel_max}" for name in names)
    return {
        alias: f"IF({is_valid}, double({name}) / {channel_max}, NULL)"
        for alias, name in zip(_NORMALISED_CHANNELS, names)
    }


def _lab_steps(channels: Sequence[str], channel_max: float) -> list[dict[str, str]]:
    """Return the sRGB to Lab conversion as sequential steps of named SQL expressions. The last step is the output."""

    def linearise(channel: str) -> str:
        gamma_expr = (
            f"pow(({channel} + {SRGB_OFFSET}D) / {1 + SRGB_OFFSET}D, {SRGB_GAMMA}D)"
        )
        return f"IF({channel} > {SRGB_KNEE}D, {gamma_expr}, {channel} / {SRGB_SLOPE}D)"

    def to_relative_xyz(weights: Sequence[float], white: float) -> str:
        terms = " + ".join(
            f"{weight}D * {channel}_linear"
            for weight, channel in zip(weights, _NORMALISED_CHANNELS)
        )
        return f"({terms}) / {white}D"

    def apply_lab_curve(ratio: str) -> str:
        return f"IF({ratio} > {LAB_KNEE}D, cbrt({ratio}), {LAB_SLOPE}D * {ratio} + {LAB_OFFSET}D)"

    return [
        _normalise_channels(channels, channel_max),
        {f"{channel}_linear": linearise(channel) for channel in _NORMALISED_CHANNELS},
        {
            f"_{axis}": to_relative_xyz(weights, white)
            for axis, weights, white in zip("xyz", RGB_TO_XYZ, WHITE_POINT)
        },
        {f"_f{axis}": apply_lab_curve(f"_{axis}") for axis in "xyz"},
        {
            "_lightness": "116 * _fy - 16",
            "_green_red": "500 * (_fx - _fy)",
            "_blue_yellow": "200 * (_fy - _fz)",
        },
    ]


def _hsv_steps(channels: Sequence[str], channel_max: float) -> list[dict[str, str]]:
    sector = """CASE WHEN _chroma = 0 THEN 0D
                     WHEN _red > greatest(_green, _blue) THEN (_green - _blue) / _chroma
                     WHEN _green > _blue THEN 2 + (_blue - _red) / _chroma
                     ELSE 4 + (_red - _green) / _chroma END"""
    return [
        _normalise_channels(channels, channel_max),
        {"_most": "greatest(_red, _green, _blue)"},
        {"_chroma": "_most - least(_red, _green, _blue)"},
        {
            "_hue": f"pmod({sector} / 6, 1D)",
            "_saturation": "IF(_chroma = 0, 0D, _chroma / _most)",
            "_value": "_most",
        },
    ]


def _apply_conversion(
    df: DataFrame,
    steps: list[dict[str, str]],
    outputs: Sequence[str],
    passthrough: Sequence[str] | None,
) -> DataFrame:
    converted_df = df
    for step in steps:
        converted_df = converted_df.withColumns(
            {name: expr(sql) for name, sql in step.items()}
        )
    passthrough_cols = df.columns if passthrough is None else passthrough
    return converted_df.select(
        *passthrough_cols, *_alias_columns([col(name) for name in steps[-1]], outputs)
    )


def _build_conversion_sql(
    table: str, steps: list[dict[str, str]], outputs: Sequence[str]
) -> str:
    for step in steps:
        table = f"(SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in step.items())} FROM {table})"
    temp_cols = ", ".join(name for step in steps for name in step)
    output_exprs = ", ".join(
        f"{name} AS {output}" for name, output in zip(steps[-1], outputs)
    )
    return f"SELECT * EXCEPT ({temp_cols}), {output_exprs} FROM {table}"


def _linear_to_srgb(linear: Column) -> Column:
    gamma_encoded = (1 + SRGB_OFFSET) * F.pow(linear, 1 / SRGB_GAMMA) - SRGB_OFFSET
    return when(linear > SRGB_KNEE / SRGB_SLOPE, gamma_encoded).otherwise(
        linear * SRGB_SLOPE
    )


def _inverse_lab_curve(value: Column) -> Column:
    cubed = F.pow(value, 3)
    return when(cubed > LAB_KNEE, cubed).otherwise((value - LAB_OFFSET) / LAB_SLOPE)


def _matrix_vector_product(
    matrix: Sequence[Sequence[float]], vector: Sequence[Column]
) -> list[Column]:
    return [sum(weight * value for weight, value in zip(row, vector)) for row in matrix]


def _unpack_triple(array_col: str) -> list[Column]:
    return [col(array_col)[index] for index in range(3)]


def _alias_columns(columns: Sequence[Column], names: Sequence[str]) -> list[Column]:
    return [column.alias(name) for column, name in zip(columns, names, strict=True)]
