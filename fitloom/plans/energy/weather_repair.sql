SELECT * FROM $filled_weather WHERE hour < 8784
