"""Data quality reports that identify issues in the inputs and measure their impact on the warehouse."""
