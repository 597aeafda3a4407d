"""Short station-day narratives: finding pending days, generating text and validating the output."""
