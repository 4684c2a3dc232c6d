"""Suggest course sites that enrolments with similar habits use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import COURSE_KEYS, ENROLMENT_KEYS
from .joins import small_side

# Stands for a site that every enrolment has opened, so that each site has a score.
ANY_SITE = -2 ** 63
# The sites of a course run are compared as matrices, for this many opened sites in a task
# and this many enrolments in a matrix.
PART_ROWS, BLOCK = 500_000, 4_096


def opened_sites(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Each site of its course run that an enrolment has opened, once."""
    sites = small_side(vle.select(*COURSE_KEYS, "id_site").distinct())
    return (student_vle.select(*ENROLMENT_KEYS, "id_site").join(sites, [*COURSE_KEYS, "id_site"], "left_semi")
            .distinct())


def _parts(opened: DataFrame) -> DataFrame:
    """Into how many parts the enrolments of each course run are dealt."""
    return small_side(opened.groupBy(*COURSE_KEYS).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")))


def _dealt(opened: DataFrame, parts: DataFrame) -> DataFrame:
    """The opened sites with their ``part``, the same for all sites of an enrolment."""
    return (opened.join(parts, COURSE_KEYS)
            .select(*ENROLMENT_KEYS, F.col("id_site").cast("long").alias("id_site"),
                    F.pmod(F.xxhash64("id_student"), "parts").alias("part")))


def _matrices(opened: pa.Table, sites: np.ndarray):
    """Enrolments and a row of 0 and 1 for each, a column per site; the first stands for any site."""
    students, row = np.unique(opened["id_student"].to_numpy(), return_inverse=True)
    column = np.searchsorted(sites, opened["id_site"].to_numpy())
    order = np.argsort(row, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(students), BLOCK):
        some = slice(*np.searchsorted(row, [start, start + BLOCK]))
        block = students[start:start + BLOCK]
        uses = np.zeros((len(block), len(sites)))
        uses[:, 0] = 1
        uses[row[some] - start, column[some]] = 1
        yield block, uses


def shared_use(opened: DataFrame) -> DataFrame:
    """``given, id_site, both``: how many enrolments of the course run opened both sites.

    Each part of a course run is counted in a task and sends one row per pair of
    sites, however many enrolments it has. A site with itself gives its users.
    """
    def count(key, rows):
        sites = np.unique(np.append(rows["id_site"].to_numpy(), ANY_SITE))
        both = sum(uses.T @ uses for _, uses in _matrices(rows, sites))
        given, site = np.nonzero(both)
        return pa.table({"code_module": pa.repeat(key[0], len(given)), "code_presentation": pa.repeat(key[1], len(given)),
                         "given": sites[given], "id_site": sites[site], "both": both[given, site].astype(np.int64)})

    return (_dealt(opened, _parts(opened)).groupBy(*COURSE_KEYS, "part")
            .applyInArrow(count, "code_module string, code_presentation string, given long, id_site long, both long")
            .groupBy(*COURSE_KEYS, "given", "id_site").agg(F.sum("both").alias("both")))


def suggest_sites(opened: DataFrame, shared: DataFrame, vle: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sites that each enrolment has not opened and is likeliest to open.

    The score of a site is the mean share of its users among those of the sites
    that the enrolment has opened. ``shared`` is what ``shared_use`` counted.
    """
    def best(key, rows, pairs):
        sites, given = np.unique(pairs["given"].to_numpy(), return_inverse=True)
        share = np.zeros((len(sites), len(sites)))
        share[given, np.searchsorted(sites, pairs["id_site"].to_numpy())] = pairs["both"].to_numpy()
        share /= share.diagonal()[:, None]
        found = []
        for students, uses in _matrices(rows, sites):
            # rounded, since the order of a sum must not decide between equal sites
            score = np.floor(uses @ share / uses.sum(axis=1, keepdims=True) * 1e9 + 0.5) / 1e9
            score[uses > 0] = -1
            top = np.argsort(-score, axis=1, kind="stable")[:, :n]
            score = np.take_along_axis(score, top, axis=1)
            row, place = np.nonzero(score >= 0)
            found.append((students[row], place + 1, sites[top[row, place]], score[row, place]))
        student, rank, site, score = map(np.concatenate, zip(*found))
        return pa.table({"code_module": pa.repeat(key[0], len(rank)), "code_presentation": pa.repeat(key[1], len(rank)),
                         "id_student": student, "rank": rank.astype(np.int32), "id_site": site, "score": score})

    parts = _parts(opened)
    everywhere = shared.join(parts, COURSE_KEYS).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    key = [*COURSE_KEYS, "part"]
    scores = _dealt(opened, parts).groupBy(*key).cogroup(everywhere.groupBy(*key)).applyInArrow(
        best, "code_module string, code_presentation string, id_student long, rank int, id_site long, score double")
    types = small_side(vle.groupBy(*COURSE_KEYS, "id_site").agg(F.min("activity_type").alias("activity_type")))
    return (scores.join(types, [*COURSE_KEYS, "id_site"])
            .select(*ENROLMENT_KEYS, "rank", "id_site", "activity_type", "score"))
