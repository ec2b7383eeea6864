"""Composite plans: the uptime report and the analyses built on the shift totals."""
