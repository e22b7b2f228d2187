"""In-year benchmark risk adjustment and the regulatory cap on risk score growth."""
