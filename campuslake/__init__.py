"""Validated data lake layers, marts and KPIs for a school's university, billing and CRM data."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
