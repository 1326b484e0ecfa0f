"""The person topic: parsing, validation, late data, profiles and joins with the text topic."""
