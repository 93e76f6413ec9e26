"""Intermediate steps of the reports and audits, exposed as standalone jobs.

Use these to trace an unexpected metric back to its inputs: the source rows, the selected codes
and shops, the counts before labeling, and the values extracted from each request.
"""
