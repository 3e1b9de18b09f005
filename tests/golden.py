"""A hand-worked star: seven made-up claims and every table, check and report worked out by hand.

The claims exercise a Sunday in the previous ISO year, half units rounding
away from zero, two payers of one claim, a provider whose latest row has a bad
physician number, NULL and unreadable recency values winning "latest", one
patient with two admission types (so two claims double), remittance money
without a payer id, a claim with every key missing, a provider without a
facility, '01' equal to '1', an unreadable admission type and a charge line
without a claim. All rows are invented for the tests.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

CLAIMS_SCHEMA = (
    "claimid bigint, providerid bigint, patient_key string, uniquepatient_key string, billeddate timestamp_ntz, "
    "importdate date, totalcharges decimal(18,2), estamtdue decimal(18,2), attendingphysiciannpi string, "
    "renderingprovidernpi string, attendingphysiciantaxonomy string, admissiontype string, admissionsource string"
)
CLAIMS = """claimid,providerid,patient_key,uniquepatient_key,billeddate,importdate,totalcharges,estamtdue,attendingphysiciannpi,renderingprovidernpi,attendingphysiciantaxonomy,admissiontype,admissionsource
1,10,PA,UA,2022-01-02 09:30:00,2022-01-05,100.00,80.00,111,211,T1,1,1
2,10,PB,,2022-04-15 08:00:00,2022-05-01,200.00,150.00,112,n/a,,3,
3,20,PC,UC,2022-04-15 17:00:00,,300.00,0.00,121,221,T2,3,2
4,20,PC,UC,2021-12-31 23:59:59,2022-02-01,50.00,50.00,122,222,T3,1,2
5,,,,,2022-03-01,0.00,,,,,,
6,30,PA,UA,2022-09-30 00:00:00,2022-10-01,400.00,400.00,131,,T4,01,1
7,40,PD,UD,2022-09-30 00:00:00,2022-10-02,70.00,70.00,141,241,T5,x,4
"""

CHARGES_SCHEMA = "claimid bigint, units string, charges decimal(18,2)"
CHARGES = """claimid,units,charges
1,2,60.00
1,1.5,40.00
2,N/A,200.00
3,5,300.00
4,1,25.00
4,,25.00
6,2.4,400.00
99,7,10.00
"""

REMITTANCES_SCHEMA = (
    "claimid bigint, eobpayerid string, eobpayername string, paidamount decimal(18,2), "
    "totaladjustmentamount decimal(18,2), lastmodifieddate string"
)
REMITTANCES = """claimid,eobpayerid,eobpayername,paidamount,totaladjustmentamount,lastmodifieddate
1,Y1,ALPHA OLD,30.00,5.00,2022-02-01 00:00:00
1,Y2,BETA,50.00,15.00,2022-03-01 00:00:00
2,Y1,ALPHA,120.00,,2022-06-01 00:00:00
3,Y3,,100.00,10.00,junk
3,Y1,ALPHA OLD,60.00,0.00,2022-05-01 00:00:00
4,,,20.00,-5.00,2022-02-10 00:00:00
6,Y4,BETA,90.00,0.00,2022-11-01 00:00:00
7,Y1,ALPHA OLD,,,2022-01-01 00:00:00
"""

FACILITIES_SCHEMA = (
    "providerid bigint, bedsize int, hospitaltype string, teachingstatus string, region string, "
    "geographicclassification string, facilityzip string"
)
FACILITIES = """providerid,bedsize,hospitaltype,teachingstatus,region,geographicclassification,facilityzip
10,250,Acute,Teaching,Southwest,Urban,850
10,250,Acute,Teaching,Southwest,Urban,850
20,,,,,,
40,80,Critical,Non-teaching,Midwest,Rural,041
"""

_CONVERT = {
    "bigint": int,
    "int": int,
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def _convert(kind: str, text: str):
    if text == "":
        return None
    if kind.startswith("decimal"):
        return Decimal(text)
    return _CONVERT[kind](text)


def parse(text: str, schema: str) -> list[tuple]:
    """CSV text to typed tuples; an empty field is NULL (so text columns here never hold '')."""
    kinds = [part.strip().split(" ", 1)[1] for part in schema.split(", ")]
    reader = csv.reader(io.StringIO(text))
    next(reader)
    return [tuple(_convert(k, v) for k, v in zip(kinds, row)) for row in reader]


def frames(spark) -> dict:
    return {
        "claimdetail": spark.createDataFrame(parse(CLAIMS, CLAIMS_SCHEMA), CLAIMS_SCHEMA),
        "claimchargedetail": spark.createDataFrame(parse(CHARGES, CHARGES_SCHEMA), CHARGES_SCHEMA),
        "eobdetail": spark.createDataFrame(parse(REMITTANCES, REMITTANCES_SCHEMA), REMITTANCES_SCHEMA),
        "facilitydetail": spark.createDataFrame(parse(FACILITIES, FACILITIES_SCHEMA), FACILITIES_SCHEMA),
    }


D = Decimal
EXPECTED_DIM_DATE = [
    (1, date(2021, 12, 31), 31, 5, "Friday", 12, "December", 2021, 52, 4),
    (2, date(2022, 1, 2), 2, 0, "Sunday", 1, "January", 2022, 52, 1),
    (3, date(2022, 4, 15), 15, 5, "Friday", 4, "April", 2022, 15, 2),
    (4, date(2022, 9, 30), 30, 5, "Friday", 9, "September", 2022, 39, 3),
]
EXPECTED_DIM_PROVIDER = [
    (10, D(112), D(0), "unknown"),
    (20, D(121), D(221), "T2"),
    (30, D(131), D(0), "T4"),
    (40, D(141), D(241), "T5"),
]
EXPECTED_DIM_FACILITY = [
    (10, 250, "Acute", "Teaching", "Southwest", "Urban", "850"),
    (20, 0, "unknown", "unknown", "unknown", "unknown", None),
    (40, 80, "Critical", "Non-teaching", "Midwest", "Rural", "041"),
]
EXPECTED_DIM_PATIENT = [
    ("PA", "UA", D(1), D(1)),
    ("PB", "unknown", D(3), D(0)),
    ("PC", "UC", D(1), D(2)),
    ("PC", "UC", D(3), D(2)),
    ("PD", "UD", D(0), D(4)),
    (None, "unknown", D(0), D(0)),
]
EXPECTED_DIM_PAYER = [("Y1", "ALPHA"), ("Y2", "BETA"), ("Y3", "unknown"), ("Y4", "BETA")]
EXPECTED_FACT = [
    (1, 10, 10, "PA", "Y2", 2, date(2022, 1, 2), D("100.00"), D("80.00"), D(4), D("80.00"), D("20.00")),
    (2, 10, 10, "PB", "Y1", 3, date(2022, 4, 15), D("200.00"), D("150.00"), None, D("120.00"), D("0.00")),
    (3, 20, 20, "PC", "Y3", 3, date(2022, 4, 15), D("300.00"), D("0.00"), D(5), D("160.00"), D("10.00")),
    (4, 20, 20, "PC", "Y3", 3, date(2022, 4, 15), D("300.00"), D("0.00"), D(5), D("160.00"), D("10.00")),
    (5, 20, 20, "PC", "unknown", 1, date(2021, 12, 31), D("50.00"), D("50.00"), D(1), D("20.00"), D("-5.00")),
    (6, 20, 20, "PC", "unknown", 1, date(2021, 12, 31), D("50.00"), D("50.00"), D(1), D("20.00"), D("-5.00")),
    (7, 0, 0, "unknown", "unknown", 0, None, D("0.00"), None, None, D("0.00"), D("0.00")),
    (8, 30, 0, "PA", "Y4", 4, date(2022, 9, 30), D("400.00"), D("400.00"), D(2), D("90.00"), D("0.00")),
    (9, 40, 40, "PD", "Y1", 4, date(2022, 9, 30), D("70.00"), D("70.00"), None, D("0.00"), D("0.00")),
]
