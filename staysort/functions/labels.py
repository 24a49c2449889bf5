"""Graded relevance labels for learning to rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grades of the default label scheme: booked, clicked, neither.
BOOKED_GRADE = 5
CLICKED_GRADE = 1


def relevance_label(
    booked: Column | str = "booking_bool",
    clicked: Column | str = "click_bool",
    booked_grade: int = BOOKED_GRADE,
    clicked_grade: int = CLICKED_GRADE,
) -> Column:
    """`booked_grade` if booked, else `clicked_grade` if clicked, else 0. Missing flags count as 0."""
    b = F.col(booked) if isinstance(booked, str) else booked
    c = F.col(clicked) if isinstance(clicked, str) else clicked
    return (
        F.when(b == 1, F.lit(booked_grade))
        .when(c == 1, F.lit(clicked_grade))
        .otherwise(F.lit(0))
        .cast("int")
    )


def position_grade(position: Column | str = "position") -> Column:
    """Grade of the display slot: 5 for 1, 4 for 2, 3 for 3-5, 2 for 6-10, else 1 (missing too)."""
    p = F.col(position) if isinstance(position, str) else position
    return (
        F.when(p == 1, 5)
        .when(p == 2, 4)
        .when(p.between(3, 5), 3)
        .when(p.between(6, 10), 2)
        .otherwise(1)
        .cast("int")
    )


def blended_label(
    booked: Column | str = "booking_bool",
    clicked: Column | str = "click_bool",
    position: Column | str = "position",
) -> Column:
    """Relevance grade plus position grade."""
    return (relevance_label(booked, clicked) + position_grade(position)).cast("int")
