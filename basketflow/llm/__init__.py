"""Operators for preparing training text: cleaning, de-duplication, labelling and token packing."""
