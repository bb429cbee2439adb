"""Small hand-built tables with the stored schemas."""

from __future__ import annotations

RULE = (
    "struct<id:string,indicationId:string,alertEventId:string,name:string,desc:string,"
    "baseScore:bigint,effectDelayDays:bigint,score:float,keyWords:array<string>,eventLable:string>"
)
INDICATION = (
    "struct<id:string,alertEventId:string,name:string,desc:string,baseScoreWeight:bigint,"
    f"score:double,scoreRuleId:string,rules:array<{RULE}>>"
)
DOCS = f"event_id string, pub_date string, indications array<{INDICATION}>"
ALERTS = "id string, name string, damping_days bigint"
IND_RULES = "id string, name string, effect_delay_days bigint"
ELEMENT_RULES = (
    "rule_seq int, alert_event_id string, element_type string, element_rule string, "
    "base_score bigint, weight double"
)
SCORES = "alert_event_id string, day timestamp_ntz, raw_score double, score int"


def rule(rid, score, alert="A", delay=None, base=None):
    return (rid, "i", alert, "n", "d", base, delay, score, ["k"], "l")


def indication(iid, alert, score_rule, rules, stored_score=99.0):
    return (iid, alert, "n", "d", 7, stored_score, score_rule, rules)


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)
