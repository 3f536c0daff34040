"""Constants of the delivery model.

The values below define the business rules: the default instant, the fleet
layout, the travel and preparation formulas, the service level, the
disruption impact tables and the forecast blend.
"""

from __future__ import annotations

from decimal import Decimal

# The instant "now" when a caller names none.
DEFAULT_AS_OF = "2025-01-01 09:00:00"

# Standard fleet: vehicles per warehouse, their capacity and speed.
FLEET_SIZE = 8
FLEET_CAPACITY = 10
FLEET_SPEED_KMH = 30

# Travel takes 2 minutes per grid km (30 km/h) whatever the vehicle.
MIN_PER_KM = 2

# Preparation estimate: PREP_BASE + (hash % PREP_SPREAD).
PREP_BASE = 5
PREP_SPREAD = 11

# Service level: delivery within 45 minutes of the order.
SLA_MINUTES = 45

# Disruption impacts by severity, matched exactly (case and blanks matter).
# Weather slowdown: travel-time multiplier; other severities give 1.00.
WEATHER_MULTIPLIER = {"low": Decimal("1.10"), "medium": Decimal("1.25"), "high": Decimal("1.40")}
WEATHER_NEUTRAL = Decimal("1.00")
# Route closure: minutes added to travel; other severities give 0.
ROUTE_PENALTY_MIN = {"low": 10, "medium": 20, "high": 30}
# Depot outage: minutes added to preparation; other severities give NULL.
DEPOT_PENALTY_MIN = {"low": 10, "medium": 20, "high": 40}

# The three disruption types that have an effect.
DEPOT_DOWN = "depot_down"
WEATHER_SLOWDOWN = "weather_slowdown"
ROUTE_CLOSED = "route_closed"
EFFECTIVE_TYPES = (DEPOT_DOWN, WEATHER_SLOWDOWN, ROUTE_CLOSED)

# Day-part demand weights by hour of creation: (first hour, last hour, weight).
DEMAND_BANDS = ((8, 9, 5), (16, 17, 4), (10, 15, 2))
DEMAND_BAND_DEFAULT = 1

# Demand forecast: minutes ahead, minutes of look-back and blend weight.
FORECAST_HORIZON_MIN = 60
FORECAST_LOOKBACK_MIN = 120
FORECAST_ALPHA = 0.7

# Decimal types of the KPI outputs.
MINUTES_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,4)"
MULTIPLIER_TYPE = "decimal(18,2)"
