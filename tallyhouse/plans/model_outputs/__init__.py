"""Parsing, validation and scoring of language model outputs."""

from tallyhouse.plans.model_outputs.evaluations import model_eval_regressions
from tallyhouse.plans.model_outputs.replies import model_reply_parse
from tallyhouse.plans.model_outputs.validation import (
    agent_output_validation,
    recommendation_reward_to_risk,
)

__all__ = [
    "agent_output_validation",
    "model_eval_regressions",
    "model_reply_parse",
    "recommendation_reward_to_risk",
]
