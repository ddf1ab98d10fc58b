"""Explicit schemas of the raw tables and of the JSON arrays inside them."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()

PROGRAMAS = T.StructType([
    T.StructField("codigoPrograma", _L),
    T.StructField("fechaSolicitud", _TS),
    T.StructField("EstadoActual", _S),
    T.StructField("Estados", _S),
    T.StructField("FechaRescindido", _S),
    T.StructField("TipoPrograma", _S),
    T.StructField("Documento_cliente", _S),
    T.StructField("tomador", _S),
    T.StructField("fechaNacimiento", _S),
    T.StructField("edad", _D),
    T.StructField("inscritos_activos", _I),
    T.StructField("mascotas_activas", _I),
    T.StructField("valorCuota_1", _S),
    T.StructField("valorUltimaCuota", _D),
    T.StructField("fechaIdealPago_CuotaCancelada", _S),
    T.StructField("LocalidadVenta", _S),
    T.StructField("Direccion", _S),
    T.StructField("coordenadas", _S),
    T.StructField("Cuotas", _S),
    T.StructField("GestionesRecaudo", _S),
    T.StructField("Observaciones", _S),
    T.StructField("unnamed_21", _S),
])

INSCRITOS = T.StructType([
    T.StructField("NOMBRE_TOMADOR", _S),
    T.StructField("EDAD_INSCRITO", _D),
    T.StructField("PLAN_EXEQUIAL", _S),
    T.StructField("PROFESION_TOMADOR", _S),
    T.StructField("PROFESION_INSCRITO", _S),
    T.StructField("PARENTESCO", _S),
    T.StructField("SUCURSAL_VENTA", _S),
])

_CATEGORICAL = [
    "qPersonas", "qMascotas", "localidad", "nombrePlan",
    "agricultor", "comerciante", "docente", "empleado", "estudiante", "hogar",
    "independiente", "oficiosVarios", "pensionado",
    "esposa", "esposo", "hermana", "hermano", "hija", "hijo", "madre",
]
_NUMERIC = [
    "edad", "diaPagoCuota", "duracion", "promPercDesc",
    "gestionExitosa", "gestionNoEjecutada", "promedioEdadInscritos",
]

DATOS_MODELO = T.StructType(
    [T.StructField("codigoPrograma", _L), T.StructField("estado", _S)]
    + [T.StructField(c, _S) for c in _CATEGORICAL]
    + [T.StructField(c, _D) for c in _NUMERIC]
)

# Invoice objects of the ``Cuotas`` column. Every field lands as text so that a
# number, a quoted number or a JSON null all parse; numbers are cast afterwards.
INVOICE_FIELDS = [
    "factura", "valorTotalFacturaSinDescuento", "valorTotalFacturaConDescuento", "cuota",
    "valorCuotaSinDescuento", "valorCuotaConDescuento", "porcentajeDescuento",
    "valorDescuento", "periodoCuota",
]
INVOICE_ARRAY = T.ArrayType(T.StructType([T.StructField(f, _S) for f in INVOICE_FIELDS]))

# Collection-attempt objects of the ``GestionesRecaudo`` column.
ATTEMPT_FIELDS = ["Estado", "FechaEnvio", "fechaidealpago", "Mensaje"]
ATTEMPT_ARRAY = T.ArrayType(T.StructType([T.StructField(f, _S) for f in ATTEMPT_FIELDS]))

TABLES = {"programas": PROGRAMAS, "inscritos": INSCRITOS, "datos_modelo": DATOS_MODELO}
