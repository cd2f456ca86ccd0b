"""Football game forecasting and odds pricing on Apache Spark."""
