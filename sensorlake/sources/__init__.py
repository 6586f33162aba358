"""Inputs and outputs: vendor CSV exports, saved server replies, the device
history store and flat CSV exports."""
