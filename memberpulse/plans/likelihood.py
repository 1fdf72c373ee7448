"""Likelihood that a new member becomes active within 30 days of joining.

A small additive log-odds model over membership attributes, fitted with
grouped aggregates only. Training members are population members whose
30-day window has passed, labelled by whether they were active in it (the
same rule as the activation KPI). For each attribute value the activation
rate is smoothed towards the overall rate,

    p_v = (activated_v + M * p) / (members_v + M),

and a member's score is ``sigmoid(logit(p) + sum_v (logit(p_v) - logit(p)))``
over its attribute values. The rate table has one row per attribute value, so
it is tiny and broadcast; members are scored in one pass.

Attributes: school (case folded), season of the first term, first-term
venture stage, and how many email fields the member has filled -- the last
matters because activity reaches a member only through an email match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from memberpulse.functions.academic import AcademicYear, date_lit, parse_as_of, term_ordinal
from memberpulse.operators.identity import EMAIL_FIELDS
from memberpulse.operators.query import sql
from memberpulse.plans.kpis import ACTIVATION_DAYS, _activation_sql
from memberpulse.plans.members import current_member_filter

# Pseudo-count pulling each attribute value's rate towards the overall rate.
SMOOTHING = 20.0

# Rates are kept inside [EPSILON, 1 - EPSILON] so log-odds stay finite.
EPSILON = 1e-4


def _features_sql(source: str) -> str:
    filled = " + ".join(f"CAST({col} IS NOT NULL AS INT)" for col, _, _ in EMAIL_FIELDS)
    return f"""
        SELECT contact_id, stack(4,
          'school', coalesce(lower(school_1), '(none)'),
          'season', coalesce(CAST({term_ordinal('first_term')} % 10 AS STRING), '(none)'),
          'stage', coalesce(first_term_venture_stage, '(none)'),
          'emails', CAST({filled} AS STRING)) AS (feature, value)
        FROM {source}
    """


def _clamp(p: str) -> str:
    return f"least(greatest({p}, {EPSILON}), {1 - EPSILON})"


def _logit(p: str) -> str:
    return f"ln({_clamp(p)} / (1 - {_clamp(p)}))"


def _scores_sql(as_of, train_before, scored: str) -> str:
    """``scored`` selects (contact_id, ...) rows of ``{dim}`` to score."""
    training = f"""
        SELECT a.contact_id, CAST(a.activated AS INT) AS y
        FROM ({_activation_sql(as_of, ACTIVATION_DAYS, current_only=False)}) a
        WHERE a.join_date < {date_lit(train_before)}
    """
    return f"""
        WITH training AS ({training}),
        train_features AS (
          SELECT f.feature, f.value, t.y
          FROM ({_features_sql('{dim}')}) f JOIN training t ON f.contact_id = t.contact_id
        ),
        rates AS (SELECT feature, value, count(1) AS n, sum(y) AS a FROM train_features GROUP BY feature, value),
        prior AS (
          -- Every attribute covers every training member once, so each gives the overall rate.
          SELECT feature, {_clamp('sum(a) / sum(n)')} AS p FROM rates GROUP BY feature
        ),
        scored AS ({scored}),
        contributions AS (
          SELECT s.contact_id, p0.p AS prior,
                 {_logit(f'(coalesce(r.a, 0) + {SMOOTHING} * p0.p) / (coalesce(r.n, 0) + {SMOOTHING})')}
                   - {_logit('p0.p')} AS delta
          FROM scored s
          JOIN ({_features_sql('{dim}')}) f ON f.contact_id = s.contact_id
          LEFT JOIN rates r ON r.feature = f.feature AND r.value = f.value
          JOIN prior p0 ON p0.feature = f.feature
        )
        SELECT contact_id, max(prior) AS prior,
               1 / (1 + exp(-({_logit('max(prior)')} + sum(delta)))) AS score
        FROM contributions GROUP BY contact_id
    """


def activation_likelihood(dim: DataFrame, facts: DataFrame, as_of, train_before=None) -> DataFrame:
    """Score this academic year's new members (first and latest term in the year of ``as_of``).

    Trained on every matured population member who joined before
    ``train_before`` (default: all whose window has passed by ``as_of``).
    Columns: contact_id, join_date, matured, activated (NULL while the window
    is open), score.
    """
    moment = parse_as_of(as_of)
    year = AcademicYear.containing(moment)
    cutoff = moment.date() - dt.timedelta(days=ACTIVATION_DAYS)
    train_before = train_before or (cutoff + dt.timedelta(days=1))
    scored = f"""
        SELECT contact_id FROM {{dim}}
        WHERE {current_member_filter(year)} AND first_term IN {year.terms_sql()}
    """
    return sql(
        dim.sparkSession,
        f"""
        WITH scores AS ({_scores_sql(as_of, train_before, scored)}),
        outcome AS ({_activation_sql(as_of, ACTIVATION_DAYS, current_only=True)})
        SELECT d.contact_id, d.join_date, o.contact_id IS NOT NULL AS matured, o.activated, s.score
        FROM {{dim}} d JOIN scores s ON d.contact_id = s.contact_id
        LEFT JOIN outcome o ON o.contact_id = d.contact_id
        """,
        dim=dim,
        facts=facts,
    )


def held_out_brier(dim: DataFrame, facts: DataFrame, as_of, split) -> DataFrame:
    """Brier scores on members joining from ``split`` on, of the model fitted before ``split``.

    One row: members, model_brier, prior_brier (always predicting the
    training activation rate). A useful model has the lower Brier score.
    """
    evaluated = f"""
        SELECT contact_id FROM ({_activation_sql(as_of, ACTIVATION_DAYS, current_only=False)})
        WHERE join_date >= {date_lit(split)}
    """
    return sql(
        dim.sparkSession,
        f"""
        WITH scores AS ({_scores_sql(as_of, split, evaluated)}),
        outcome AS ({_activation_sql(as_of, ACTIVATION_DAYS, current_only=False)})
        SELECT CAST(count(1) AS BIGINT) AS members,
               avg(pow(s.score - CAST(o.activated AS DOUBLE), 2)) AS model_brier,
               avg(pow(s.prior - CAST(o.activated AS DOUBLE), 2)) AS prior_brier
        FROM scores s JOIN outcome o ON s.contact_id = o.contact_id
        """,
        dim=dim,
        facts=facts,
    )
