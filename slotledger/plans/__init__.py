"""The stages of the daily run, as DataFrame transformations.

Outputs are published by `slotledger.jobs`, never by this package.
"""
