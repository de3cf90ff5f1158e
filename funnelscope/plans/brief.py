"""Executive brief per funnel, written from the fact sheet.

The brief is assembled with Spark string expressions from the fields of the
fact sheet (`report.report_struct`), so every figure in it is a computed
fact. A team that wants a hosted language model to write the prose can send
the fact sheet JSON (`report.report_json`) to it instead; this module does
not call any remote service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.exprs import fixed
from funnelscope.operators.aggregates import Keys
from funnelscope.operators.anomalies import action_for
from funnelscope.plans.report import report_struct
from funnelscope.plans.storage import Scratch
from funnelscope.settings import ALL_CLEAR, DEFAULT_KEYS, DEFAULTS, Thresholds

MOVE_FIELDS = ("from_channel", "to_channel", "weekly_move", "gain_low", "gain_base", "gain_high", "confidence")


def _text(template: str, *values: Column) -> Column:
    """The template with each {} replaced by a value; NULL if a value is NULL."""
    parts = template.split("{}")
    return F.concat(F.lit(parts[0]), *[x for value, part in zip(values, parts[1:]) for x in (value, F.lit(part))])


def _whole(c: Column) -> Column:
    return F.format_number(c, 0)


def _move_line(move: Column) -> Column:
    return _text("Move ${} a week from {} to {} → an estimated ${} to ${} more revenue a week ({} confidence)",
                 _whole(move["weekly_move"]), move["from_channel"], move["to_channel"],
                 _whole(move["gain_low"]), _whole(move["gain_high"]), F.lower(move["confidence"]))


def _flag_line(flag: Column) -> Column:
    """The action for a flag and what it should win back."""
    size, week = fixed(F.abs(flag["value"]) * 100, 1), F.date_format(flag["week"], "yyyy-MM-dd")
    outcome = (
        F.when(flag["rule"] == "revenue_drop", _text("win back the {}% of revenue lost in the week of {}", size, week))
        .when(flag["rule"] == "cvr_drop", _text("undo the {}% fall in conversion in the week of {}", size, week))
        .when(flag["rule"] == "roas_floor", _text("lift the return on ad spend from the {}x of the week of {}", fixed(flag["value"], 2), week))
        .otherwise(_text("no more spend on {}, whose traffic fell {}%", flag["channel"], size))
    )
    return _text("{} → {}", F.rtrim(action_for(flag["rule"]), F.lit(".")), outcome)


def executive_brief(df: DataFrame, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS,
                    scratch: Scratch | None = None) -> DataFrame:
    """Per key: its flags, an action for each, up to three budget moves, and a written brief.

    The brief has four headed parts: the headline, what the data says, three
    moves, and what to check first. Where there are fewer than three budget
    moves, actions for flags and then for the biggest leak take their place.
    """
    r = report_struct(df, keys, t, scratch=scratch).select(*keys, "report.*")
    fired = F.filter("anomalies", lambda a: a["rule"] != ALL_CLEAR)
    totals, step = F.col("totals"), F.replace(F.col("funnel_leak.step"), F.lit(" → "), F.lit(" to "))
    lost = fixed("funnel_leak.drop_pct", 1)
    headline = _text("The funnel earned ${} from {} purchases over {}.", _whole(totals["revenue"]), _whole(totals["purchases"]), F.col("date_range"))
    story = F.concat_ws(
        " ",
        _text("{} visitors came, and ${} went into ads at a blended return of {}x.",
              _whole(totals["visitors"]), _whole(totals["total_ad_spend"]), fixed(totals["blended_roas"], 1)),
        _text("{}% of visitors bought.", fixed(totals["overall_cvr_pct"], 2)),
        _text("The biggest loss is from {}, where {}% of those who reached the stage before leave.", step, lost),
        F.when(F.size("_flags") > 0, _text("Warning signs over the period: {}.", F.size("_flags").cast("string")))
        .otherwise(F.lit("No warning sign showed over the period.")),
    )
    leak_line = _text("Review the step from {} → fewer than the {}% who leave there today", step, lost)
    lines = F.concat(F.transform("budget_opportunities", _move_line), F.transform("_flags", _flag_line), F.array(leak_line))
    checks = (
        "- Observed: revenue, traffic, spend and the changes between weeks. Assumed: how much more revenue extra spend "
        "brings in, so all gains are estimates, not forecasts.\n"
        "- Before spending more, verify that tracking was complete in the flagged weeks and that the receiving channel can take more budget."
    )
    brief = F.concat(
        F.lit("**The Headline**\n"), F.coalesce(headline, F.lit("The funnel has 0 dated weeks.")),
        F.lit("\n\n**What the Data Is Telling Us**\n"), story,
        F.lit("\n\n**Three Moves for Next Week**\n"),
        F.array_join(F.transform(F.slice(F.array_compact(lines), 1, 3), lambda x: F.concat(F.lit("- "), x)), "\n"),
        F.lit("\n\n**Assumptions & Checks**\n" + checks),
    )
    return r.withColumn("_flags", fired).select(
        *keys,
        F.transform("_flags", lambda a: F.struct(*[a[c].alias(c) for c in ("rule", "week", "channel")])).alias("flags"),
        F.transform("_flags", lambda a: action_for(a["rule"])).alias("actions"),
        F.transform("budget_opportunities", lambda m: F.struct(*[m[c].alias(c) for c in MOVE_FIELDS])).alias("moves"),
        brief.alias("brief"),
    )


def write_briefs(df: DataFrame, out_dir: str, keys: Keys = DEFAULT_KEYS, t: Thresholds = DEFAULTS) -> DataFrame:
    """Write the briefs of all keys to a folder as JSON lines, one per key, and return them as written."""
    with Scratch(df.sparkSession) as scratch:
        briefs = executive_brief(df, keys, t, scratch)
        schema = briefs.schema
        briefs.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)
    return df.sparkSession.read.schema(schema).json(out_dir)
