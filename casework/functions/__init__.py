"""Column expressions shared by the jobs: text folding, case status, dates and times."""

from casework.functions.text import fold, folded_in
from casework.functions.cases import case_status
from casework.functions.times import days_between, is_time_of_day

__all__ = ["fold", "folded_in", "case_status", "is_time_of_day", "days_between"]
