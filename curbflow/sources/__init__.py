"""Ride data sources, and decoders from each wire format to typed rows."""
